"""Standalone load jobs over the tables in ``data_dir``. Each writes its rows and audit log under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.analytics.places import build_alias_groups, extract_code_name_pairs
from vereda.clean import incidents, places, survey
from vereda.clean.statistics import build_from_tables
from vereda.concurrency import run_concurrently
from vereda.extract.raw import build_extract
from vereda.load import dimensions, links, statistics
from vereda.load.survey import build_survey_load
from vereda.operators.frames import highest
from vereda.operators.joins import lookup_join
from vereda.sources.tables import Tables
from vereda.storage.editions import publish
from vereda.storage.scratch import stage
from vereda.warehouse.audit import build_bulk_audit_log, inserts
from vereda.warehouse.model import Warehouse


def _publish_new(
    spark: SparkSession,
    out_dir: str | None,
    new: dict[str, DataFrame],
    **others: DataFrame
) -> None:
    """Publish each table's new rows with an audit log. ``others`` are also written, overriding same-named tables."""
    publish(
        spark,
        out_dir,
        tables={**new, "audit": build_bulk_audit_log(inserts(new)), **others},
    )


def _new_risks(tables: Tables) -> DataFrame:
    derived_risks_df = incidents.derived_risks(
        incidents.normalize_reports(tables["incident_reports"])
    )
    return dimensions.build_new_risks(
        derived_risks_df, highest(tables["catalog_entries"], "entry_id")
    )


def load_geography(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fetched regions and countries into an empty warehouse, adding the home country if it is missing."""
    raw_df = build_extract(Tables(spark, data_dir)["api_responses"], "countries")
    geography_load = dimensions.geography(stage(places.countries(raw_df)))
    new_tables = {
        "regions": geography_load.regions,
        "countries": geography_load.countries,
    }
    _publish_new(spark, out_dir, new_tables, rejected_countries=geography_load.rejected)
    return lookup_join(
        geography_load.countries,
        geography_load.regions.toDF("region_id", "region"),
        "region_id",
    )


def load_catalogs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the six static catalogs into an empty warehouse, each with ids starting at 1."""
    validated_df = stage(
        dimensions.validate_catalog(Tables(spark, data_dir)["catalog_entries"])
    )
    _publish_new(spark, out_dir, dimensions.build_catalog_tables(validated_df))
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def load_risks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one risk per distinct cause of death to the stored risks."""
    new_df = _new_risks(Tables(spark, data_dir)).drop("cause")
    stored_df = Warehouse.stored(spark, data_dir)["risks"]
    _publish_new(spark, out_dir, {"risks": new_df}, risks=stored_df.unionByName(new_df))
    return stored_df.withColumn("derived", F.lit(False)).unionByName(
        new_df.withColumn("derived", F.lit(True))
    )


def _match_statistics(tables: Tables, use_aliases: bool) -> DataFrame:
    demographics_df = places.demographics(
        build_extract(tables["api_responses"], "demographics")
    )
    general_df, asylum_df, aliases_df = run_concurrently(
        tables.spark,
        lambda: build_from_tables(tables),
        lambda: stage(demographics_df.select(*statistics.ASYLUM_COLUMNS)),
        lambda: (
            build_alias_groups(extract_code_name_pairs(tables["api_responses"]))
            if use_aliases
            else None
        ),
    )
    warehouse = Warehouse.of_tables(tables)
    return statistics.with_country_id(
        statistics.union_statistic_feeds(general_df, asylum_df), warehouse, aliases_df
    )


def list_statistics_matched_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics that fail the exact country lookup but match by alias, without loading anything."""
    return _match_statistics(Tables(spark, data_dir), use_aliases=True).filter(
        F.col("matched_by") == "alias"
    )


def load_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    use_aliases: bool = False,
) -> DataFrame:
    """Append the clean statistics that match a stored country, and return the match result for every row."""
    tables = Tables(spark, data_dir)
    stored_df = tables["global_statistics"]
    numbered_df = statistics.with_new_ids(
        _match_statistics(tables, use_aliases), highest(stored_df, "id")
    )
    new_df = statistics.select_statistic_rows(numbered_df)
    _publish_new(
        spark,
        out_dir,
        {"global_statistics": new_df},
        global_statistics=stored_df.unionByName(new_df),
        match_report=statistics.build_match_report(numbered_df),
    )
    return numbered_df.drop("id")


def load_survey_migrations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    unknown_destination: int | None = None,
) -> DataFrame:
    """Add a migrant and a migration for every survey profile, and a period for every year that lacks one."""
    tables = Tables(spark, data_dir)
    profiles_df, *last_ids = run_concurrently(
        spark,
        lambda: stage(survey.profiles(tables["survey_answers"])),
        lambda: highest(tables["catalog_entries"], "entry_id"),
        lambda: highest(tables["migrants"], "migrant_id"),
        lambda: highest(tables["migrations"], "migration_id"),
    )
    survey_load = build_survey_load(
        profiles_df, Warehouse.stored(spark, data_dir), *last_ids, unknown_destination
    )
    audit_df = build_bulk_audit_log(
        [*inserts(survey_load.tables), survey_load.status_updates]
    )
    publish(
        spark,
        out_dir,
        tables={
            **survey_load.tables,
            "audit": audit_df,
            "rejected_migrations": survey_load.without_migration,
        },
    )
    return survey_load.rows


def load_risk_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_risk: int = links.MIGRATIONS_PER_RISK,
) -> DataFrame:
    """Link each newly derived risk to the next ``per_risk`` stored migrations."""
    tables = Tables(spark, data_dir)
    risks_df, migration_index, last_id = run_concurrently(
        spark,
        lambda: links.select_linkable_risks(_new_risks(tables)),
        lambda: links.index_migrations(tables["migrations"]),
        lambda: highest(tables.or_empty("migration_links"), "link_id"),
    )
    links_df = stage(
        links.build_risk_links(risks_df, migration_index, last_id, per_risk)
    )
    _publish_new(spark, out_dir, {"migration_risk": links.risk_rows(links_df)})
    return links_df.drop("id")


def load_impact_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_impact: int = links.MIGRATIONS_PER_IMPACT,
    all_impacts: bool = False,
) -> DataFrame:
    """Assign the stored migrations to impacts round-robin, and link the first ``per_impact`` for each impact."""
    tables = Tables(spark, data_dir)
    migration_index, last_id = run_concurrently(
        spark,
        lambda: links.index_migrations(tables["migrations"]),
        lambda: highest(tables.or_empty("migration_links"), "link_id"),
    )
    assignments_df = links.assign_impacts_round_robin(
        Warehouse.stored(spark, data_dir)["impacts"],
        migration_index,
        last_id,
        per_impact,
        all_impacts,
    )
    _publish_new(
        spark,
        out_dir,
        {"migration_impact": stage(links.select_impact_rows(assignments_df))},
    )
    return assignments_df.drop("id")
