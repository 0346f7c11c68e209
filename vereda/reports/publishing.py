"""Publish the report views as temp views for SQL users and as CSV exports for the dashboard."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently, run_each_isolated
from vereda.operators.frames import create_literal_df, union_all, union_tagged
from vereda.reports.views import BASE_VIEWS, DASHBOARD_VIEWS, View
from vereda.storage.editions import Snapshot, new_edition
from vereda.warehouse.model import Warehouse

log = logging.getLogger(__name__)


class Export(NamedTuple):
    schema: str
    measure: str


EXPORTS = {
    "vw_top_motives": Export(
        "category string, motive string, total_migrations bigint", "total_migrations"
    ),
    "vw_origin_countries": Export(
        "origin_country string, iso_code string, region string, total_migrants bigint",
        "total_migrants",
    ),
    "vw_international_comparison": Export(
        """destination_country string, iso_code string, year int, total_migrants bigint,
        world_percentage decimal(5,2), source string""",
        "total_migrants",
    ),
    "vw_migrant_risks": Export("risk_type string, risk string, cases bigint", "cases"),
    "vw_impacts_on_mexico": Export(
        "impact_type string, impact string, frequency bigint", "frequency"
    ),
    "vw_demographic_profile": Export(
        "sex string, socioeconomic_level string, total bigint", "total"
    ),
}


def register_views(
    warehouse: Warehouse, views: Mapping[str, View] = BASE_VIEWS | DASHBOARD_VIEWS
) -> None:
    """Register the views as temp views in this session, replacing any with the same name."""
    for name, build_view in views.items():
        build_view(warehouse).createOrReplaceTempView(name)


def publish_and_verify(warehouse: Warehouse) -> DataFrame:
    """Register the nine base views, replace six with their dashboard variants, and return row counts for both."""
    spark = warehouse.spark
    # spark.table() resolves a view at lookup time, so both variants can be counted concurrently afterwards.
    view_dfs = {}
    for variant, views in {"base": BASE_VIEWS, "final": DASHBOARD_VIEWS}.items():
        register_views(warehouse, views)
        view_dfs |= {(variant, name): spark.table(name) for name in views}
    row_counts = map_concurrently(spark, view_dfs, lambda key: view_dfs[key].count())
    rows = [
        (
            name,
            name in DASHBOARD_VIEWS,
            row_counts["base", name],
            row_counts.get(("final", name), row_counts["base", name]),
        )
        for name in BASE_VIEWS
    ]
    return create_literal_df(
        spark,
        rows,
        "view_name string, patched boolean, base_rows bigint, final_rows bigint",
    )


def export_dashboard_views(warehouse: Warehouse, root: str | None) -> Snapshot:
    """Export each dashboard view to CSV independently. A failed view is logged and keeps its previous export."""
    with new_edition(warehouse.spark, root) as snapshot:
        failed_views = run_each_isolated(
            warehouse.spark,
            DASHBOARD_VIEWS,
            lambda name: snapshot.write(csv={name: DASHBOARD_VIEWS[name](warehouse)}),
        )
        snapshot.mark_failed(failed_views)
    log.info(
        "%d of %d views exported, %d rows",
        len(snapshot.written),
        len(EXPORTS),
        sum(snapshot.written.values()),
    )
    return snapshot


def read_exports(
    spark: SparkSession, snapshot: Snapshot | None
) -> dict[str, DataFrame]:
    """Read the exported views, keyed by name. A missing export yields an empty DataFrame."""
    if snapshot is None:
        return {
            name: create_literal_df(spark, [], export.schema)
            for name, export in EXPORTS.items()
        }
    return map_concurrently(
        spark, EXPORTS, lambda name: snapshot.csv(name, EXPORTS[name].schema)
    )


def measure_exports(spark: SparkSession, snapshot: Snapshot | None) -> DataFrame:
    """Compute each view's ``row_count`` and ``measure_sum`` from its exported files."""
    metrics_by_view = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.sum(EXPORTS[name].measure).alias("measure_sum"),
        )
        for name, df in read_exports(spark, snapshot).items()
    }
    return union_tagged(metrics_by_view, "view_name").fillna(0)


def headline(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the five KPIs for the dashboard's home page as a single row."""
    kpis = {
        "total_migrations": ("vw_top_motives", F.sum("total_migrations")),
        "origin_countries": ("vw_origin_countries", F.count_distinct("origin_country")),
        "comparison_rows": ("vw_international_comparison", F.count("*")),
        "risk_cases": ("vw_migrant_risks", F.sum("cases")),
        "impact_records": ("vw_impacts_on_mexico", F.sum("frequency")),
    }
    kpi_df = union_all(
        views[view_name].agg(agg_expr.alias(kpi))
        for kpi, (view_name, agg_expr) in kpis.items()
    )
    return kpi_df.agg(*(F.coalesce(F.sum(kpi), F.lit(0)).alias(kpi) for kpi in kpis))
