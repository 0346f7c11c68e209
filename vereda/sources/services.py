"""Fetch live API responses into a DataFrame with the same schema as recorded responses.

Requests run on the executors, one page at a time across all active fetches. Each page is staged before it
is classified, so a response is never refetched or changed once a downstream step has read it.
"""

import sys
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.operators.frames import create_literal_df, union_all
from vereda.sources.paging import MAX_PAGES, classify_responses
from vereda.storage.scratch import stage
from vereda.vocabulary import INDICATOR_YEARS, NET_MIGRATION_SERIES

# Lets tasks call ``http_get`` on executors where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and returns the HTTP status and body. Raises OSError if the connection fails.
Transport = Callable[[str], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 15

# The public endpoint of each API.
ENDPOINTS = {
    "country": "https://restcountries.com/v3.1/alpha/{key}",
    "indicator": (
        f"https://api.worldbank.org/v2/country/{{key}}/indicator/{NET_MIGRATION_SERIES}?format=json&per_page=50"
    ),
    "demographics": (
        "https://api.unhcr.org/population/v1/demographics/?coa=MEX&coo={key}"
        f"&yearFrom={INDICATOR_YEARS[0]}&yearTo={INDICATOR_YEARS[-1]}&limit=300&page={{page}}"
    ),
}

# Default request keys: the countries under study and asylum seekers' countries of origin.
COUNTRY_CODES = "MX US GT HN SV VE CO CU HT NI EC PE BO BR AR DO JM PY UY PA".split()
ASYLUM_ORIGINS = {
    "GTM": "Guatemala",
    "HND": "Honduras",
    "SLV": "El Salvador",
    "VEN": "Venezuela",
    "CUB": "Cuba",
    "HTI": "Haiti",
    "NIC": "Nicaragua",
    "ECU": "Ecuador",
    "COL": "Colombia",
    "PER": "Peru",
    "BOL": "Bolivia",
    "BRA": "Brazil",
    "ARG": "Argentina",
    "DOM": "Dominican Republic",
    "JAM": "Jamaica",
    "PRY": "Paraguay",
    "URY": "Uruguay",
    "PAN": "Panama",
    "SYR": "Syria",
    "AFG": "Afghanistan",
    "CMR": "Cameroon",
    "SOM": "Somalia",
    "YEM": "Yemen",
    "COD": "Dem. Rep. Congo",
    "ETH": "Ethiopia",
}

FETCH_COLUMNS = ["fetch_id", "api", "request_key", "request_name"]
_FETCH_SCHEMA = "fetch_id bigint, api string, request_key string, request_name string"


def default_fetches(spark: SparkSession) -> DataFrame:
    """Return one fetch for each API and each of its default request keys."""
    fetches = [
        (api, code, None) for api in ("country", "indicator") for code in COUNTRY_CODES
    ]
    fetches += [("demographics", code, name) for code, name in ASYLUM_ORIGINS.items()]
    return create_literal_df(
        spark,
        [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches, 1)],
        _FETCH_SCHEMA,
    )


def http_get(url: str) -> tuple[int | None, str | None]:
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, None


def fetch_responses(
    fetches_df: DataFrame,
    transport: Transport = http_get,
    endpoints: Mapping[str, str] = ENDPOINTS,
    connections: int = 8,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Run the fetches with at most ``connections`` concurrent requests. A failed request stops only its own fetch."""

    def fetch_page(api: str, key: str, page: int) -> tuple[int | None, str | None]:
        try:
            return transport(endpoints[api].format(key=quote(key, safe=""), page=page))
        except (OSError, HTTPException):
            return None, None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = list(
                map(fetch_page, batch["api"], batch["request_key"], batch["page"])
            )
            statuses = pd.array([status for status, _ in responses], dtype="Int32")
            yield batch.assign(status=statuses, body=[body for _, body in responses])

    page_dfs = []
    active_df = fetches_df.where(F.col("api").isin(*endpoints))
    for page in range(1, max_pages + 1):
        requests_df = active_df.select(
            *FETCH_COLUMNS, F.lit(page).alias("page")
        ).repartition(connections, "fetch_id")
        responses_df = requests_df.mapInPandas(
            fetch_partition, f"{_FETCH_SCHEMA}, page int, status int, body string"
        )
        page_dfs.append(
            stage(responses_df.withColumn("fetched_at", F.current_timestamp()))
        )
        active_df = classify_responses(page_dfs[-1], max_pages).where(
            F.col("outcome") == "more"
        )
        if active_df.isEmpty():
            break
    return union_all(page_dfs).select(
        (F.col("fetch_id") * max_pages + F.col("page")).alias("response_id"), "*"
    )
