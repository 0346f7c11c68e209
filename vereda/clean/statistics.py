"""Combine yearly country statistics from four sources into one table.

Three sources report net migration and one reports the migrant stock in the home country. All are
stored in ``total_migrants`` as absolute values, so outflows and inflows of the same size rank equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.clean import stock
from vereda.extract.raw import build_extracts
from vereda.functions.numbers import WIDE_INTEGER_TYPE, abs_integer, rounded_percent
from vereda.functions.text import normalize_code, trim_whitespace
from vereda.operators.dedup import keep_first
from vereda.operators.frames import union_tagged, filter_without_pushdown
from vereda.sources.tables import Tables
from vereda.storage.scratch import stage
from vereda.vocabulary import FIRST_YEAR, HOME_COUNTRY

SOURCES = ("WB_API", "WB_CSV", "WORLDPOP", "UNDESA")
STATISTIC_KEY = ["source", "iso", "country", "year"]


def source_order(
    id_column: str, part_column: str | None = None, position_column: str | None = None
) -> Column:
    """Build a sort key for a row's position in its source, using the same struct type for all sources."""
    fields = [
        F.col(id_column),
        *(
            F.col(column) if column else F.lit(0)
            for column in (part_column, position_column)
        ),
    ]
    return (
        F.struct(*fields)
        .cast(f"struct<delivery {WIDE_INTEGER_TYPE}, part bigint, place bigint>")
        .alias("source_order")
    )


def conform_sources(
    net_migration: DataFrame,
    indicator: DataFrame,
    population: DataFrame,
    stock_df: DataFrame,
) -> DataFrame:
    """Union the valid rows of three extracts and the cleaned stock, adding ``source`` and ``source_order``."""
    empty_iso = F.lit("")
    common_columns = ["country", "year", "net_migration"]
    home_stock_df = stock_df.filter(trim_whitespace("destination") == HOME_COUNTRY)
    source_dfs = [
        net_migration.dropna(subset="iso").select(
            "iso", *common_columns, source_order("fetch_id", "position")
        ),
        indicator.dropna(subset="iso").select(
            "iso", *common_columns, source_order("file_id", "column_no", "record_no")
        ),
        population.dropna(subset="country").select(
            empty_iso, *common_columns, source_order("file_id", "record_no")
        ),
        home_stock_df.select(
            empty_iso, "origin", "year", "total", source_order("line_id")
        ),
    ]
    dfs_by_source = {
        name: df.toDF("iso", "country", "year", "value", "source_order")
        for name, df in zip(SOURCES, source_dfs)
    }
    valid_df = filter_without_pushdown(
        union_tagged(dfs_by_source, "source"),
        (F.col("year") >= FIRST_YEAR) & F.col("value").isNotNull(),
    )
    return valid_df.select(
        "source",
        normalize_code("iso").alias("iso"),
        trim_whitespace("country").alias("country"),
        "year",
        abs_integer("value").alias("total_migrants"),
        "source_order",
    )


def with_world_share(df: DataFrame, weight_column: str = "total_migrants") -> DataFrame:
    """Add ``world_percentage``: ``total_migrants`` as a percentage of the ``weight_column`` sum per source and year."""
    # A few sources times at most 10,000 years: small enough to broadcast at any scale.
    world_totals = F.broadcast(
        df.groupBy("source", "year").agg(
            F.sum(F.col(weight_column).cast(WIDE_INTEGER_TYPE)).alias("world")
        )
    )
    share = rounded_percent("total_migrants", "world", digits=2).alias(
        "world_percentage"
    )
    return df.join(world_totals, ["source", "year"]).select(*df.columns, share)


def deduplicate_statistics(df: DataFrame) -> DataFrame:
    """Keep the first row per source, ISO code, country and year, with the row count in ``copies``.

    The world share is relative to the source's total for the year, including duplicates.
    """
    reported_total = F.sum(F.col("total_migrants").cast(WIDE_INTEGER_TYPE))
    deduplicated_df = keep_first(
        df, STATISTIC_KEY, "source_order", reported=reported_total, copies=F.count("*")
    )
    with_share_df = with_world_share(
        stage(deduplicated_df.drop("source_order")), "reported"
    )
    return with_share_df.select(
        *STATISTIC_KEY, "total_migrants", "world_percentage", "copies"
    )


def build_from_tables(tables: Tables) -> DataFrame:
    """Build the cleaned statistics directly from the input tables, treating missing tables as empty."""
    sources = {
        name: tables.or_empty(name) for name in ("api_responses", "source_files")
    }
    raw = build_extracts(sources, ["net_migration", "wide_indicator", "population"])
    return deduplicate_statistics(
        conform_sources(
            *raw.values(),
            stock.kept(stock.cast_numeric_columns(tables.or_empty("migrant_stock"))),
        )
    )
