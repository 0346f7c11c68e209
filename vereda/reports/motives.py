"""Migration motive reports derived from the live or exported motives view.

The view has at most one row per motive in the lookup table, so window partitions stay small at any scale.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.numbers import percent, rounded_percent


def category_highlights(motives: DataFrame) -> DataFrame:
    """Return each category's share and top motive, flagging the overall leaders. Ties are broken by name."""
    sort_key = F.struct(-F.col("total_migrations"), F.col("motive").isNull(), "motive")
    category_totals = motives.groupBy("category").agg(
        F.sum("total_migrations").alias("total_migrations"),
        F.count("motive").alias("motives"),
        F.min_by("motive", sort_key).alias("top_motive"),
        F.max("total_migrations").alias("top_total"),
    )
    grand_total = F.sum("total_migrations").over(Window.partitionBy())

    def is_top_ranked(measure: str):
        return (
            F.row_number().over(
                Window.orderBy(F.desc(measure), F.asc_nulls_last("category"))
            )
            == 1
        )

    return category_totals.select(
        "category",
        "total_migrations",
        percent("total_migrations", grand_total).alias("share"),
        "motives",
        "top_motive",
        percent("top_total", grand_total).alias("top_motive_share"),
        is_top_ranked("total_migrations").alias("leading_category"),
        is_top_ranked("top_total").alias("has_leading_motive"),
    )


def ranking(
    motives: DataFrame, category: str | None = None, ascending: bool = False
) -> DataFrame:
    """Rank each motive overall (scope ``all``) and within its category.

    If ``category`` is set, return only that category's ranking. ``ascending`` sorts the least frequent first.
    """
    scope_window = Window.partitionBy(
        "scope", F.when(F.col("scope") == "category", F.col("category"))
    )
    rank_window = scope_window.orderBy(
        F.desc("total_migrations"),
        F.asc_nulls_last("motive"),
        F.asc_nulls_last("category"),
    )
    ranked = motives.select(
        F.explode(F.lit(["all", "category"])).alias("scope"), "*"
    ).select(
        "*",
        F.row_number().over(rank_window).alias("position"),
        rounded_percent(
            "total_migrations", F.sum("total_migrations").over(scope_window), digits=1
        ).alias("share"),
    )
    if category is not None:
        ranked = ranked.filter(
            (F.col("scope") == "category") & (F.col("category") == category)
        )
    label = F.format_string(
        "%,d (%s%%)", "total_migrations", F.col("share").cast("string")
    )
    return ranked.withColumn("label", label).orderBy(
        "scope", F.desc("position") if ascending else "position"
    )
