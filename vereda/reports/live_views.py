"""Define the nine report views as permanent views over a shared warehouse.

The catalog stores views as SQL text, so these queries duplicate the DataFrame logic in ``views``, using each
view's final form. Any session on the same catalog can query them by name and get current data. A session that
has already read a table must run ``REFRESH TABLE`` to see changes made by another session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently
from vereda.operators.frames import union_tagged
from vereda.reports.publishing import EXPORTS
from vereda.storage.catalog import SharedTables
from vereda.vocabulary import (
    ACTIONS,
    ASYLUM_SOURCE,
    HOME_COUNTRY,
    IMPACT_TYPES,
    STATUSES,
    UNKNOWN,
)
from vereda.warehouse.schema import TABLES


def _order_by_values_sql(column: str, values: Sequence[str]) -> str:
    return f"nullif(array_position(array({', '.join(map(repr, values))}), {column}), 0) NULLS LAST"


# ``{name}`` placeholders are replaced with fully qualified table names.
VIEW_QUERIES = {
    "vw_top_motives": """
        SELECT categories.name AS category, motives.name AS motive, sum(count) AS total_migrations
        FROM (SELECT motive_id, count(*) AS count FROM {migrations} GROUP BY motive_id)
        JOIN {motives} motives USING (motive_id)
        JOIN {motive_categories} categories USING (category_id)
        GROUP BY ALL ORDER BY total_migrations DESC""",
    "vw_origin_countries": f"""
        SELECT countries.name AS origin_country, iso_code, coalesce(regions.name, '{UNKNOWN}') AS region,
            sum(total) AS total_migrants
        FROM (
            SELECT country_id, sum(total_migrants) AS total
            FROM {{global_statistics}} WHERE source = '{ASYLUM_SOURCE}' GROUP BY country_id
        )
        JOIN {{countries}} countries USING (country_id)
        LEFT JOIN {{regions}} regions USING (region_id)
        WHERE countries.name != '{HOME_COUNTRY}'
        GROUP BY ALL ORDER BY total_migrants DESC""",
    "vw_international_comparison": """
        SELECT name AS destination_country, iso_code, year, total_migrants, world_percentage, source
        FROM {global_statistics} JOIN {countries} USING (country_id)
        ORDER BY year DESC, total_migrants DESC, id""",
    "vw_migrant_risks": """
        SELECT type AS risk_type, description AS risk, sum(count) AS cases
        FROM (SELECT risk_id, count(*) AS count FROM {migration_risk} GROUP BY risk_id)
        JOIN {risks} USING (risk_id)
        GROUP BY ALL ORDER BY cases DESC""",
    "vw_impacts_on_mexico": f"""
        SELECT type AS impact_type, description AS impact, sum(count) AS frequency
        FROM (SELECT impact_id, count(*) AS count FROM {{migration_impact}} GROUP BY impact_id)
        JOIN {{impacts}} USING (impact_id)
        GROUP BY ALL ORDER BY {_order_by_values_sql("impact_type", IMPACT_TYPES)}, frequency DESC""",
    "vw_demographic_profile": """
        SELECT sex, description AS socioeconomic_level, sum(count) AS total
        FROM (
            SELECT sex, socioeconomic_level_id AS level_id, sum(count) AS count
            FROM (SELECT migrant_id, count(*) AS count FROM {migrations} GROUP BY migrant_id)
            JOIN {migrants} USING (migrant_id) GROUP BY ALL
        )
        JOIN {socioeconomic_levels} USING (level_id)
        GROUP BY ALL ORDER BY total DESC""",
    "vw_audit_summary": f"""
        SELECT affected_table, action_type, count(*) AS total_actions, max(action_timestamp) AS last_action_at
        FROM {{audit}}
        GROUP BY ALL ORDER BY affected_table, {_order_by_values_sql("action_type", ACTIONS)}""",
    "vw_yearly_trends": """
        SELECT year, name AS destination_country, sum(count) AS total_migrations
        FROM (SELECT destination_country_id AS country_id, period_id, count(*) AS count FROM {migrations} GROUP BY ALL)
        JOIN {countries} USING (country_id)
        JOIN {periods} USING (period_id)
        GROUP BY ALL ORDER BY year DESC, total_migrations DESC""",
    "vw_status_distribution": f"""
        SELECT destination_country, year, migration_status, total,
            CAST(((20000 * total + whole) DIV (2 * whole)) * 0.01 AS DECIMAL(5, 2)) AS percentage
        FROM (
            SELECT name AS destination_country, year, migration_status, sum(count) AS total,
                sum(sum(count)) OVER (PARTITION BY name, year) AS whole
            FROM (
                SELECT destination_country_id AS country_id, period_id, migration_status, count(*) AS count
                FROM {{migrations}} GROUP BY ALL
            )
            JOIN {{countries}} USING (country_id)
            JOIN {{periods}} USING (period_id)
            GROUP BY name, year, migration_status
        )
        ORDER BY destination_country, year NULLS LAST, {_order_by_values_sql("migration_status", STATUSES)},
            migration_status NULLS LAST""",
}

MEASURES = {
    **{name: export.measure for name, export in EXPORTS.items()},
    "vw_audit_summary": "total_actions",
    "vw_yearly_trends": "total_migrations",
    "vw_status_distribution": "total",
}


def publish_live_views(shared: SharedTables) -> None:
    """Create or replace the views in the same database as the shared tables."""
    qualified_names = {name: shared.full_name(name) for name in TABLES}
    for view, query in VIEW_QUERIES.items():
        shared.spark.sql(
            f"CREATE OR REPLACE VIEW {shared.full_name(view)} AS {query.format(**qualified_names)}"
        )


def attach_warehouse(spark: SparkSession, location: str) -> str:
    """Register a shared warehouse's tables and views in the current catalog, and return the database name.

    Not needed for processes that share a metastore.
    """
    if (shared := SharedTables.at(spark, location)) is None:
        raise FileNotFoundError(f"no warehouse is shared under {location}")
    map_concurrently(spark, TABLES, shared.__getitem__)
    publish_live_views(shared)
    return shared.database


def measure_views(spark: SparkSession, database: str) -> DataFrame:
    """Query each view by its catalog name and return its ``row_count`` and ``measure_sum``."""
    view_metrics = {
        view: spark.table(f"`{database}`.{view}")
        .agg(F.count("*"), F.sum(measure))
        .toDF("row_count", "measure_sum")
        for view, measure in MEASURES.items()
    }
    return union_tagged(view_metrics, "view_name").fillna(0)
