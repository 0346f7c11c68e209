"""Migration corridor metrics, based on the yearly migrant stock of each origin-destination pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.clean import stock
from vereda.functions.numbers import (
    WIDE_INTEGER_TYPE,
    abs_integer,
    percent,
    percent_change,
)
from vereda.functions.text import trim_whitespace
from vereda.operators.dedup import keep_first
from vereda.operators.frames import highest, filter_without_pushdown
from vereda.operators.numbering import number_rows_by_key
from vereda.operators.page_rank import page_rank
from vereda.storage.scratch import stage


def prepare_corridor_lines(raw_df: DataFrame) -> DataFrame:
    """Return valid stock rows with a trimmed, non-empty origin and destination and a non-negative integer ``stock``."""
    corridors_df = stock.kept(stock.cast_numeric_columns(raw_df)).select(
        trim_whitespace("destination").alias("destination"),
        trim_whitespace("origin").alias("origin"),
        "year",
        abs_integer("total").alias("stock"),
        "line_id",
    )
    return corridors_df.filter((F.col("destination") != "") & (F.col("origin") != ""))


def _deduplicate_corridors(corridors_df: DataFrame) -> DataFrame:
    return keep_first(corridors_df, ["destination", "origin", "year"], "line_id").drop(
        "line_id"
    )


def compute_balance(corridors_df: DataFrame) -> DataFrame:
    """Compute the stock in each direction and the net balance for each pair of places and year.

    Both directions are computed in a single aggregation, which takes one shuffle and avoids a self-join.
    """
    origin = F.col("origin")
    destination = F.col("destination")
    first_stock = {
        name: F.min_by("stock", F.when(direction, F.col("line_id")))
        for name, direction in {
            "a_to_b": origin < destination,
            "b_to_a": origin > destination,
        }.items()
    }
    a_to_b, b_to_a = (F.coalesce(value, F.lit(0)) for value in first_stock.values())
    return (
        corridors_df.filter(origin != destination)
        .withColumns(
            {
                "place_a": F.least(origin, destination),
                "place_b": F.greatest(origin, destination),
            }
        )
        .groupBy("place_a", "place_b", "year")
        .agg(
            a_to_b.alias("a_to_b"),
            b_to_a.alias("b_to_a"),
            (a_to_b - b_to_a).alias("net"),
            (
                first_stock["a_to_b"].isNotNull() & first_stock["b_to_a"].isNotNull()
            ).alias("both_reported"),
        )
    )


def compute_growth(corridors_df: DataFrame) -> DataFrame:
    """Compute each corridor's yearly rank and share within its destination, and percent change since its last year."""
    # The lag window is small (one row per corridor and year), but a destination may have any number of origins.
    previous_stock = F.lag("stock").over(
        Window.partitionBy("destination", "origin").orderBy("year")
    )
    ranked_df = number_rows_by_key(
        _deduplicate_corridors(corridors_df).withColumn(
            "change_pct", percent_change("stock", previous_stock)
        ),
        ["destination", "year"],
        [F.desc("stock"), "origin"],
        "position",
        hosted=F.sum(F.col("stock").cast(WIDE_INTEGER_TYPE)),
    )
    share = percent("stock", "hosted").alias("share")
    return ranked_df.select(
        "destination", "origin", "year", "stock", "position", share, "change_pct"
    )


def compute_centrality(corridors_df: DataFrame, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` and ``inbound`` stock of each place on an active corridor in the latest year."""
    latest_df = _deduplicate_corridors(
        filter_without_pushdown(
            corridors_df, F.col("year") == highest(corridors_df, "year")
        )
    )
    active_df = latest_df.filter(
        (F.col("stock") > 0) & (F.col("origin") != F.col("destination"))
    )
    edges_df = stage(active_df.select("origin", "destination", "stock"))
    inbound_df = edges_df.groupBy(F.col("destination").alias("place")).agg(
        F.sum("stock").alias("inbound")
    )
    return (
        page_rank(edges_df, damping)
        .toDF("place", "score")
        .join(inbound_df, "place", "left")
        .fillna({"inbound": 0})
    )
