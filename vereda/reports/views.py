"""Functions that build the report views from a warehouse.

Facts are pre-aggregated by integer key before joining to dimension labels. The large shuffle
therefore carries one row per task and key, no matter how many migrations share a motive or destination.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.codes import list_order_key
from vereda.functions.numbers import rounded_percent, rounded_quotient
from vereda.storage.scratch import stage
from vereda.vocabulary import (
    ACTIONS,
    ASYLUM_SOURCE,
    HOME_CODE,
    HOME_COUNTRY,
    IMPACT_TYPES,
    STATUSES,
    UNKNOWN,
)
from vereda.warehouse.members import get_destination_names
from vereda.warehouse.model import Warehouse

View = Callable[[Warehouse], DataFrame]

_DESTINATION_PERIOD_KEYS = ("destination_country_id", "period_id")


def _sum_counts(counts: DataFrame, group_cols: list[str], measure: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(F.sum("count").alias(measure))


def filter_migrations_by_destination(
    warehouse: Warehouse, destination: str | None
) -> DataFrame:
    """Filter migrations by destination ISO code, or return all of them if ``destination`` is None."""
    if destination is None:
        return warehouse["migrations"]
    countries = warehouse["countries"].filter(F.col("iso_code") == destination)
    return warehouse["migrations"].join(
        countries, F.col("destination_country_id") == F.col("country_id"), "semi"
    )


def _migrant_counts(warehouse: Warehouse, destination: str | None) -> DataFrame:
    counts = (
        filter_migrations_by_destination(warehouse, destination)
        .groupBy("migrant_id")
        .count()
    )
    return counts.join(warehouse["migrants"], "migrant_id")


def _link_counts(
    warehouse: Warehouse, bridge_table: str, key_col: str, destination: str | None
) -> DataFrame:
    if destination is None:
        return warehouse[bridge_table].groupBy(key_col).count()
    return (
        warehouse[bridge_table]
        .join(
            filter_migrations_by_destination(warehouse, destination),
            "migration_id",
            "semi",
        )
        .groupBy(key_col)
        .count()
    )


def _region_names(warehouse: Warehouse) -> DataFrame:
    return warehouse["regions"].withColumnRenamed("name", "region")


def _motive_totals(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    joined_df = counts.join(
        warehouse["motives"].withColumnRenamed("name", "motive"), "motive_id"
    )
    joined_df = joined_df.join(
        warehouse["motive_categories"].withColumnRenamed("name", "category"),
        "category_id",
    )
    return _sum_counts(joined_df, ["category", "motive"], "total_migrations").orderBy(
        F.desc("total_migrations")
    )


def motives(warehouse: Warehouse, destination: str | None = None) -> DataFrame:
    """Count migrations by motive and category, excluding motives without a category."""
    return _motive_totals(
        warehouse,
        filter_migrations_by_destination(warehouse, destination)
        .groupBy("motive_id")
        .count(),
    )


def migrant_origins(
    warehouse: Warehouse, destination: str | None = HOME_CODE
) -> DataFrame:
    """Count migrations by the migrant's country and region of origin."""
    countries = warehouse["countries"].withColumnsRenamed(
        {"country_id": "origin_country_id", "name": "origin_country"}
    )
    joined_df = (
        _sum_counts(
            _migrant_counts(warehouse, destination), ["origin_country_id"], "count"
        )
        .join(countries, "origin_country_id")
        .join(_region_names(warehouse), "region_id")
    )
    return _sum_counts(
        joined_df, ["origin_country", "region"], "total_migrants"
    ).orderBy(F.desc("total_migrants"))


def asylum_totals(warehouse: Warehouse) -> DataFrame:
    """Sum asylum seekers across all years for each country that has asylum statistics."""
    statistics = warehouse["global_statistics"].filter(F.col("source") == ASYLUM_SOURCE)
    totals = statistics.groupBy("country_id").agg(
        F.sum("total_migrants").alias("total_migrants")
    )
    return totals.join(
        warehouse["countries"].withColumnRenamed("name", "origin_country"), "country_id"
    )


def asylum_origins(warehouse: Warehouse, home: str = HOME_COUNTRY) -> DataFrame:
    """Sum asylum seekers by origin country, ISO code and region, excluding the ``home`` country."""
    return (
        asylum_totals(warehouse)
        .filter(F.col("origin_country") != home)
        .join(_region_names(warehouse), "region_id", "left")
        .fillna({"region": UNKNOWN})
        .groupBy("origin_country", "iso_code", "region")
        .agg(F.sum("total_migrants").alias("total_migrants"))
        .orderBy(F.desc("total_migrants"))
    )


def comparison(warehouse: Warehouse) -> DataFrame:
    """Return all statistics joined to their country, sorted by year and total descending."""
    countries = warehouse["countries"].withColumnRenamed("name", "destination_country")
    return (
        warehouse["global_statistics"]
        .join(countries, "country_id")
        # The id tiebreaker avoids skew by letting range partitioning split tied rows across tasks.
        .orderBy(F.desc("year"), F.desc("total_migrants"), "id")
        .select(
            "destination_country",
            "iso_code",
            "year",
            "total_migrants",
            "world_percentage",
            "source",
        )
    )


def risks(warehouse: Warehouse, destination: str | None = None) -> DataFrame:
    """Count migration links per risk. Without a destination, orphaned links (no matching migration) are included."""
    risk_dim = warehouse["risks"].withColumnsRenamed(
        {"type": "risk_type", "description": "risk"}
    )
    counts = _link_counts(warehouse, "migration_risk", "risk_id", destination).join(
        risk_dim, "risk_id"
    )
    return _sum_counts(counts, ["risk_type", "risk"], "cases").orderBy(F.desc("cases"))


def impacts(warehouse: Warehouse, destination: str | None = None) -> DataFrame:
    """Count migration links per impact. Without a destination, orphaned links (no matching migration) are included."""
    impact_dim = warehouse["impacts"].withColumnsRenamed(
        {"type": "impact_type", "description": "impact"}
    )
    counts = _link_counts(warehouse, "migration_impact", "impact_id", destination).join(
        impact_dim, "impact_id"
    )
    frequencies = _sum_counts(counts, ["impact_type", "impact"], "frequency")
    return frequencies.orderBy(
        list_order_key("impact_type", IMPACT_TYPES), F.desc("frequency")
    )


def demographics(warehouse: Warehouse, destination: str | None = None) -> DataFrame:
    """Count migrations by sex and socioeconomic level, with the mean age weighted by migration count."""
    levels = warehouse["socioeconomic_levels"].toDF(
        "socioeconomic_level_id", "socioeconomic_level"
    )
    level_totals = (
        _migrant_counts(warehouse, destination)
        .groupBy("sex", "socioeconomic_level_id")
        .agg(
            F.sum("count").alias("total"),
            F.sum(F.col("age") * F.col("count")).alias("ages"),
            F.sum(F.when(F.col("age").isNotNull(), F.col("count"))).alias("with_age"),
        )
    )
    mean_age = rounded_quotient(
        F.sum("ages"), F.sum("with_age"), digits=1, half_up=True
    )
    return (
        level_totals.join(levels, "socioeconomic_level_id")
        .groupBy("sex", "socioeconomic_level")
        .agg(
            mean_age.cast("decimal(11,1)").alias("average_age"),
            F.sum("total").alias("total"),
        )
        .orderBy(F.desc("total"))
    )


def _sum_by_destination_and_year(
    warehouse: Warehouse, counts: DataFrame, *extra_group_cols: str
) -> DataFrame:
    joined_df = counts.join(get_destination_names(warehouse), "destination_country_id")
    joined_df = joined_df.join(warehouse["periods"], "period_id")
    return _sum_counts(
        joined_df, ["destination_country", "year", *extra_group_cols], "total"
    )


def _yearly_trends(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    return (
        _sum_by_destination_and_year(warehouse, counts)
        .select("year", "destination_country", F.col("total").alias("total_migrations"))
        .orderBy(F.desc("year"), F.desc("total_migrations"))
    )


def yearly_trends(warehouse: Warehouse) -> DataFrame:
    """Count migrations by year and destination."""
    return _yearly_trends(
        warehouse, warehouse["migrations"].groupBy(*_DESTINATION_PERIOD_KEYS).count()
    )


def _status_distribution(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    totals = _sum_by_destination_and_year(warehouse, counts, "migration_status")
    group_total = F.sum("total").over(Window.partitionBy("destination_country", "year"))
    return totals.withColumn(
        "percentage", rounded_percent("total", group_total, digits=2, half_up=True)
    ).orderBy(
        "destination_country",
        F.asc_nulls_last("year"),
        list_order_key("migration_status", STATUSES),
        F.asc_nulls_last("migration_status"),
    )


def status_distribution(warehouse: Warehouse) -> DataFrame:
    """Count migrations by destination, year and status, with each status's percentage of the destination-year total."""
    counts = (
        warehouse["migrations"]
        .groupBy(*_DESTINATION_PERIOD_KEYS, "migration_status")
        .count()
    )
    return _status_distribution(warehouse, counts)


def build_migration_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the three views that count all migrations from a single eager scan and return them keyed by name.

    The scan aggregates two grouping sets. The yearly trends are a roll-up of the second.
    """
    status_group_cols = [*_DESTINATION_PERIOD_KEYS, "migration_status"]
    grouped = warehouse["migrations"].groupingSets(
        [["motive_id"], status_group_cols], "motive_id", *status_group_cols
    )
    counts = stage(
        grouped.agg(
            F.count("*").alias("count"),
            (F.grouping("motive_id") == 0).alias("by_motive"),
        )
    )
    return {
        "vw_top_motives": _motive_totals(warehouse, counts.filter("by_motive")),
        "vw_yearly_trends": _yearly_trends(warehouse, counts.filter("NOT by_motive")),
        "vw_status_distribution": _status_distribution(
            warehouse, counts.filter("NOT by_motive")
        ),
    }


def audit_summary(warehouse: Warehouse) -> DataFrame:
    """Count audit records by table and action, with the latest timestamp for each."""
    return (
        warehouse["audit"]
        .groupBy("affected_table", "action_type")
        .agg(
            F.count("*").alias("total_actions"),
            F.max("action_timestamp").alias("last_action_at"),
        )
        .orderBy("affected_table", list_order_key("action_type", ACTIONS))
    )


# Views registered first, filtered to the home country wherever a destination filter applies.
BASE_VIEWS: dict[str, View] = {
    "vw_top_motives": lambda warehouse: motives(warehouse, HOME_CODE),
    "vw_origin_countries": migrant_origins,
    "vw_international_comparison": lambda warehouse: comparison(warehouse).drop(
        "iso_code"
    ),
    "vw_migrant_risks": lambda warehouse: risks(warehouse, HOME_CODE),
    "vw_impacts_on_mexico": lambda warehouse: impacts(warehouse, HOME_CODE),
    "vw_demographic_profile": lambda warehouse: demographics(warehouse, HOME_CODE),
    "vw_audit_summary": audit_summary,
    "vw_yearly_trends": yearly_trends,
    "vw_status_distribution": status_distribution,
}

# Broader variants that replace six of the base views. The dashboard reads these.
DASHBOARD_VIEWS: dict[str, View] = {
    "vw_top_motives": motives,
    "vw_origin_countries": asylum_origins,
    "vw_international_comparison": comparison,
    "vw_migrant_risks": risks,
    "vw_impacts_on_mexico": impacts,
    "vw_demographic_profile": lambda warehouse: demographics(warehouse).drop(
        "average_age"
    ),
}
