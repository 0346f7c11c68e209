"""Flatten the JSON responses of the three APIs into rows. String values are preserved exactly as received.

Each function takes the output of ``paging.resolve_requests`` for a single API.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.numbers import (
    to_rounded_integer,
    to_whole,
    to_integer_array,
    to_year,
)
from vereda.operators.frames import spread, filter_without_pushdown
from vereda.sources.paging import FAILURE_OUTCOMES, PAGED_API, parse_json
from vereda.storage.scratch import stage
from vereda.vocabulary import HOME_COUNTRY, INDICATOR_YEARS, UNKNOWN

# Asylum seeker counts by sex and age band, followed by the overall total.
AGE_BANDS = ("0_4", "5_11", "12_17", "18_59", "60", "total")
BAND_COUNT_COLUMNS = tuple(f"{sex}_{band}" for sex in "fm" for band in AGE_BANDS)
DEMOGRAPHIC_COUNT_COLUMNS = (*BAND_COUNT_COLUMNS, "total")

_COUNTRY_SCHEMA = "name struct<common: string>, region string"
_OBSERVATION_SCHEMA = "country struct<value: string>, date string, value string"
_DEMOGRAPHIC_ITEM_SCHEMA = ", ".join(
    f"{name} string"
    for name in ("year", "coo", "coo_name", "coa_name", *DEMOGRAPHIC_COUNT_COLUMNS)
)


def _parse_country() -> Column:
    return parse_json(F.get("items", 0), _COUNTRY_SCHEMA)


def _observations() -> Column:
    return parse_json(F.get("items", 1), "array<string>")


def _explode_items(requests: DataFrame, items: Column, schema: str) -> DataFrame:
    """Explode ``items`` into one row per item, with a 1-based ``position`` and a column per parsed field."""
    exploded_df = requests.select("*", F.posexplode(items).alias("index", "item"))
    return exploded_df.select(
        "*",
        (F.col("index") + 1).alias("position"),
        F.inline(F.array(parse_json("item", schema))),
    )


def countries(requests: DataFrame) -> DataFrame:
    """Extract the ISO code, name and region from each fetch that returned a country."""
    countries_df = _explode_items(
        requests, F.slice("items", 1, 1), _COUNTRY_SCHEMA
    ).filter(F.col("name.common").isNotNull())
    region = F.coalesce("region", F.lit(UNKNOWN)).alias("region")
    return countries_df.select(
        "fetch_id",
        F.col("request_key").alias("iso"),
        F.col("name.common").alias("name"),
        region,
    )


def net_migration(requests: DataFrame) -> DataFrame:
    """Extract the non-null net migration observations for ``INDICATOR_YEARS``, rounded to integers."""
    observations_df = _explode_items(requests, _observations(), _OBSERVATION_SCHEMA)
    values_df = observations_df.filter(
        F.col("date").isin(*map(str, INDICATOR_YEARS))
    ).select(
        "fetch_id",
        "position",
        F.col("request_key").alias("iso"),
        F.col("country.value").alias("country"),
        F.col("date").try_cast("int").alias("year"),
        to_rounded_integer("value").alias("net_migration"),
    )
    return filter_without_pushdown(values_df, F.col("net_migration").isNotNull())


def demographics(requests: DataFrame) -> DataFrame:
    """Extract the items of every fetched page. Missing counts default to 0; non-numeric counts become null."""
    items_df = _explode_items(
        requests, F.col("items"), _DEMOGRAPHIC_ITEM_SCHEMA
    ).select(
        "fetch_id",
        "page",
        "position",
        "year",
        F.coalesce("coo_name", "request_name").alias("origin"),
        F.coalesce("coo", "request_key").alias("iso_origin"),
        F.coalesce("coa_name", F.lit(HOME_COUNTRY)).alias("destination"),
        *(
            F.coalesce(col_name, F.lit("0")).alias(col_name)
            for col_name in DEMOGRAPHIC_COUNT_COLUMNS
        ),
    )
    # Parse the total separately so that column pruning can skip the age bands for jobs that only need the total.
    typed_df = items_df.withColumns(
        {"year": to_year("year"), "total": to_whole("total")}
    )
    return spread(typed_df, to_integer_array(BAND_COUNT_COLUMNS), BAND_COUNT_COLUMNS)


def build_fetch_report(requests: DataFrame, api: str) -> DataFrame:
    """Summarize each fetch of one API: request key, record count, last page, and final outcome and HTTP status."""
    record_count_by_api = {
        "country": _parse_country()["name"]["common"].isNotNull().cast("int"),
        "indicator": F.array_size(_observations()),
        "demographics": F.col("item_count"),
    }
    return requests.groupBy("fetch_id").agg(
        F.min_by("request_key", "page").alias("request_key"),
        F.coalesce(F.sum(record_count_by_api[api]), F.lit(0)).alias("records"),
        F.max("page").alias("last_page"),
        F.max_by("outcome", "page").alias("outcome"),
        F.max_by("status", "page").alias("status"),
    )


def reports(requests: DataFrame, api: str) -> dict[str, DataFrame]:
    """Report failed or empty fetches and, for the paginated API, the record count per origin."""
    fetches_df = build_fetch_report(requests, api)
    is_failed = F.col("outcome").isin(*FAILURE_OUTCOMES) | (F.col("records") == 0)
    if api != PAGED_API:
        return {"failed_fetches": fetches_df.filter(is_failed)}
    fetches_df = stage(fetches_df)
    per_origin_df = fetches_df.groupBy("request_key").agg(
        F.sum("records").alias("records")
    )
    return {"failed_fetches": fetches_df.filter(is_failed), "per_origin": per_origin_df}
