"""Define the source, schema and accompanying reports of each of the eight raw extracts."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently, run_concurrently
from vereda.extract import files, responses
from vereda.functions.survey import SURVEY_CODES
from vereda.sources.deliveries import Feed, split_into_blocks
from vereda.sources.paging import resolve_requests
from vereda.storage.editions import Snapshot
from vereda.storage.scratch import stage

Transform = Callable[[DataFrame], DataFrame]

# Partition column of each input table.
_PARTITION_COLUMNS = {"api_responses": "api", "source_files": "feed"}


class Extract(NamedTuple):
    """An extract definition. ``rows`` and ``reports`` both transform partition ``part`` of the input table ``source``."""

    source: str
    part: str
    rows: Transform
    reports: Callable[[DataFrame], Mapping[str, DataFrame]]
    schema: str


def _make_api_extract(api: str, transform: Transform, schema: str) -> Extract:
    return Extract(
        "api_responses",
        api,
        transform,
        partial(responses.reports, api=api),
        f"fetch_id bigint, {schema}",
    )


def _make_feed_extract(feed: Feed, transform: Transform, schema: str) -> Extract:
    def build_reports(blocks_df: DataFrame) -> dict[str, DataFrame]:
        return {"unusable_files": files.unusable_files(blocks_df, feed)}

    return Extract(
        "source_files", feed.name, transform, build_reports, f"file_id bigint, {schema}"
    )


def build_schema_ddl(col_names: Iterable[str], column_type: str) -> str:
    return ", ".join(f"{name} {column_type}" for name in col_names)


EXTRACTS = {
    "countries": _make_api_extract(
        "country", responses.countries, "iso string, name string, region string"
    ),
    "net_migration": _make_api_extract(
        "indicator",
        responses.net_migration,
        "position int, iso string, country string, year int, net_migration bigint",
    ),
    "demographics": _make_api_extract(
        "demographics",
        responses.demographics,
        f"""page int, position int, year int, origin string, iso_origin string, destination string,
        {build_schema_ddl(responses.DEMOGRAPHIC_COUNT_COLUMNS, "bigint")}""",
    ),
    "stock": _make_feed_extract(
        files.STOCK,
        files.stock,
        "record_no bigint, destination string, origin string, year int, total double, male double, female double",
    ),
    "population": _make_feed_extract(
        files.POPULATION,
        files.population,
        "record_no bigint, country string, year int, population bigint, net_migration double",
    ),
    "incidents": _make_feed_extract(
        files.INCIDENTS,
        files.incidents,
        f"record_no bigint, {build_schema_ddl(files.INCIDENTS.headers, 'string')}",
    ),
    "wide_indicator": _make_feed_extract(
        files.INDICATOR,
        files.wide_indicator,
        "column_no int, record_no bigint, country string, iso string, year int, net_migration bigint",
    ),
    "survey": _make_feed_extract(
        files.SURVEY,
        files.survey,
        f"""record_no bigint, {build_schema_ddl((files.SURVEY_RENAMES.get(code, code) for code in SURVEY_CODES), "int")},
        sex string, motive string, category string, status string, socioeconomic_level string, origin_country string,
        destination_country string""",
    ),
}


def _prepare_extract_inputs(
    sources: Mapping[str, DataFrame], names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return each named extract's input (resolved requests or decoded blocks), reading each source table only once."""
    selected_extracts = {name: EXTRACTS[name] for name in names}

    def read_source(source: str) -> DataFrame:
        partitions = [
            extract.part
            for extract in selected_extracts.values()
            if extract.source == source
        ]
        if source == "api_responses":
            return resolve_requests(sources[source], partitions)
        return stage(
            split_into_blocks(sources[source].filter(F.col("feed").isin(partitions))),
            partition_by="feed",
        )

    required_sources = sorted(
        {extract.source for extract in selected_extracts.values()}
    )
    tables = map_concurrently(
        sources[required_sources[0]].sparkSession, required_sources, read_source
    )
    return {
        name: tables[extract.source].filter(
            F.col(_PARTITION_COLUMNS[extract.source]) == extract.part
        )
        for name, extract in selected_extracts.items()
    }


def build_extracts(
    sources: Mapping[str, DataFrame], names: Iterable[str] = tuple(EXTRACTS)
) -> dict[str, DataFrame]:
    """Build the named extracts from ``sources``, the input tables keyed by name."""
    return {
        name: EXTRACTS[name].rows(input_df)
        for name, input_df in _prepare_extract_inputs(sources, names).items()
    }


def build_extract(source_df: DataFrame, name: str) -> DataFrame:
    """Build a single extract from its input table."""
    return build_extracts({EXTRACTS[name].source: source_df}, [name])[name]


def write_extracts(
    snapshot: Snapshot,
    sources: Mapping[str, DataFrame],
    names: Iterable[str] = tuple(EXTRACTS),
) -> None:
    """Write the named extracts and their reports, such as ``stock_unusable_files``, as CSV."""
    inputs = _prepare_extract_inputs(sources, names)

    def write_extract(name: str) -> None:
        def write_reports() -> None:
            snapshot.write(
                csv={
                    f"{name}_{report_name}": df
                    for report_name, df in EXTRACTS[name].reports(inputs[name]).items()
                }
            )

        run_concurrently(
            snapshot.spark,
            lambda: snapshot.write(csv={name: EXTRACTS[name].rows(inputs[name])}),
            write_reports,
        )

    map_concurrently(snapshot.spark, inputs, write_extract)


def read_extracts(
    snapshot: Snapshot, names: Iterable[str] = tuple(EXTRACTS)
) -> dict[str, DataFrame]:
    return map_concurrently(
        snapshot.spark, names, lambda name: snapshot.csv(name, EXTRACTS[name].schema)
    )
