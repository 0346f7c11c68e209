"""API pagination rules, applied to a DataFrame of responses.

A fetch is a sequence of requests for one location. It starts at page 1 and continues only while
the API reports more pages. The same rules drive live requests and the replay of recorded ones.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.columns import ColumnOrName
from vereda.functions.numbers import to_number
from vereda.storage.scratch import stage

PAGED_API = "demographics"
MAX_PAGES = 50
FAILURE_OUTCOMES = ("http_error", "bad_body")

# By default Spark accepts some invalid JSON, and rejects valid JSON with very long strings or numbers.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# Sentinel that never occurs in a response body.
_END_MARKER = uuid.uuid4().hex


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON of any size using a schema whose leaf fields are strings. For duplicate keys, the last value is used.

    A string field accepts any value as JSON text, so an unexpected type in one field or item does not affect others.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def classify_responses(
    responses_df: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Replace ``body`` with the request's ``outcome``, its ``items`` as JSON strings, and the page's ``item_count``.

    Items come from the response envelope for the paginated API, and from the top-level array for other APIs.
    """
    # The parser stops after one value. Wrap the body in an array with a sentinel to detect trailing content.
    wrapped = parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_MARKER}"]')), "array<string>"
    )
    is_well_formed = F.col("body").rlike(r"^\s*[\[{]") & F.get(wrapped, 1).eqNullSafe(
        _END_MARKER
    )
    is_paged = F.col("api") == PAGED_API
    page_items = F.col("envelope.items")
    outcome = (
        F.when(~F.col("status").eqNullSafe(200), "http_error")
        .when(~is_well_formed, "bad_body")
        .when(~is_paged, "last")
        .when(F.coalesce(F.array_size(page_items), F.lit(0)) == 0, "empty")
        .when(
            F.col("page") >= F.coalesce(to_number("envelope.maxPages"), F.lit(1)),
            "last",
        )
        .when(F.col("page") >= max_pages, "limit")
        .otherwise("more")
    )
    items = F.when(is_paged, page_items).when(
        F.col("body").rlike(r"^\s*\["), parse_json("body", "array<string>")
    )
    return (
        responses_df.withColumn(
            "envelope",
            F.when(
                is_paged, parse_json("body", "maxPages string, items array<string>")
            ),
        )
        .withColumn("outcome", outcome)
        .withColumn("items", F.when(~F.col("outcome").isin(*FAILURE_OUTCOMES), items))
        .withColumn(
            "item_count", F.coalesce(F.when(is_paged, F.array_size("items")), F.lit(0))
        )
        .drop("body", "envelope")
    )


def resolve_requests(
    responses_df: DataFrame,
    apis: Sequence[str] | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the requests that pagination reaches for ``apis`` (default: all), each classified by its first response.

    Bodies are read and parsed once, eagerly. Deduplication and page reachability are computed
    from the narrow columns only.
    """
    last_page = F.when(F.col("api") == PAGED_API, max_pages).otherwise(1)
    responses_df = responses_df.filter(F.col("page").between(1, last_page))
    if apis is not None:
        responses_df = responses_df.filter(F.col("api").isin(list(apis)))
    first_ids_df = responses_df.groupBy("api", "fetch_id", "page").agg(
        F.min("response_id").alias("response_id")
    )
    pages_df = stage(
        classify_responses(
            responses_df.join(first_ids_df, "response_id", "semi"), max_pages
        ),
        partition_by="api",
    )

    # After deduplication, each fetch has at most ``max_pages`` rows in this window.
    preceding = (
        Window.partitionBy("fetch_id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reachable = (
        F.count_if(F.col("outcome") == "more").over(preceding) == F.col("page") - 1
    ).alias("reached")
    paged_api_df = pages_df.filter(F.col("api") == PAGED_API)
    unreachable_df = paged_api_df.select("response_id", is_reachable).filter(
        "NOT reached"
    )
    return pages_df.filter(F.col("api") != PAGED_API).unionByName(
        paged_api_df.join(unreachable_df, "response_id", "anti")
    )
