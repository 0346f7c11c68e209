"""Incremental refresh: merge cleaned source data into a warehouse.

The target is the warehouse that a full refresh loaded under the output folder, falling back to the one in the
data folder. Its tables are never rewritten. Each run publishes one *increment* containing the inserted and
updated rows, their audit records and the run's ledger entries. These are published atomically, so an interrupted
run leaves no partial changes, and reruns are idempotent.

A record is treated as new as follows:

* a country, if neither its code nor its name matches an existing one, and its region, if no region has that name;
* a statistic, according to the rules in ``restatements``;
* a survey profile, the first time it is received. Its migration is linked to an impact below its link limit;
* a cause of death, if no risk has that description.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.clean.survey import PROFILE_COLUMNS
from vereda.concurrency import map_concurrently, run_concurrently
from vereda.functions.text import normalize_name
from vereda.load import dimensions, links
from vereda.load.statistics import union_statistic_feeds, with_country_id
from vereda.load.survey import SurveyLoad, build_survey_load
from vereda.operators.dedup import keep_first
from vereda.operators.frames import highest, create_literal_df
from vereda.operators.joins import lookup_join
from vereda.operators.numbering import assign_ids
from vereda.plans.ledger import Ledger
from vereda.plans.restatements import compute_statistic_changes
from vereda.sources.tables import Tables
from vereda.storage.editions import Snapshot, new_edition
from vereda.storage.scratch import stage
from vereda.warehouse.audit import BulkChange, build_bulk_audit_log, inserts
from vereda.warehouse.members import build_id_lookup
from vereda.warehouse.model import WAREHOUSE_DIR, Warehouse, write_increment
from vereda.warehouse.schema import TABLES


def _get_max_id(warehouse: Warehouse, table_name: str) -> int:
    return highest(warehouse[table_name], TABLES[table_name].key)


def _empty_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    return create_literal_df(warehouse.spark, [], TABLES[table_name].schema)


def _reassign_ids(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Assign new ids starting after the table's maximum id, preserving the order of the original ids."""
    key = TABLES[table_name].key
    return assign_ids(
        df.withColumnRenamed(key, "own_id"),
        ["own_id"],
        key,
        _get_max_id(warehouse, table_name),
    )


def _build_new_geography(
    warehouse: Warehouse, clean_countries_df: DataFrame
) -> dict[str, DataFrame]:
    incoming = dimensions.geography(clean_countries_df)
    regions_df = incoming.regions.withColumn("label", normalize_name("name"))
    matched_df = with_country_id(
        incoming.countries.selectExpr("iso_code AS iso", "name AS country"), warehouse
    )
    unmatched_df = matched_df.filter(F.col("matched_by") == "none").selectExpr(
        "country AS name"
    )
    new_countries_df = _reassign_ids(
        warehouse, "countries", incoming.countries.join(unmatched_df, "name", "semi")
    )

    existing_regions_df = build_id_lookup(warehouse["regions"], normalize_name("name"))
    new_regions_df = _reassign_ids(
        warehouse,
        "regions",
        regions_df.join(new_countries_df, "region_id", "semi").join(
            existing_regions_df, "label", "anti"
        ),
    )
    id_mapping_df = regions_df.select("region_id", "label").join(
        existing_regions_df.union(new_regions_df.select("label", "region_id")), "label"
    )
    new_countries_df = lookup_join(
        new_countries_df, id_mapping_df, "region_id"
    ).withColumn("region_id", F.col("member_id"))
    return {
        name: df.select(*TABLES[name].columns)
        for name, df in (("regions", new_regions_df), ("countries", new_countries_df))
    }


def _build_survey_increment(
    warehouse: Warehouse, ledger: Ledger, profiles_df: DataFrame
) -> tuple[DataFrame, SurveyLoad]:
    new_profiles_df = profiles_df.join(
        ledger.profiles(profiles_df.select(*PROFILE_COLUMNS).schema),
        PROFILE_COLUMNS,
        "anti",
    )
    max_ids = map_concurrently(
        warehouse.spark,
        ["periods", "migrants", "migrations"],
        lambda name: _get_max_id(warehouse, name),
    )
    return new_profiles_df.select(*PROFILE_COLUMNS), build_survey_load(
        new_profiles_df, warehouse, *max_ids.values()
    )


def _build_new_risks(warehouse: Warehouse, derived_risks_df: DataFrame) -> DataFrame:
    truncated_df = derived_risks_df.withColumn(
        "stored_as", F.substring("description", 1, dimensions.MAX_RISK_LENGTH)
    )
    existing_df = warehouse["risks"].select(F.col("description").alias("stored_as"))
    unmatched_df = keep_first(truncated_df, ["stored_as"], "first_report_id").join(
        existing_df, "stored_as", "anti"
    )
    return dimensions.build_new_risks(unmatched_df, _get_max_id(warehouse, "risks"))


def _build_risk_links(warehouse: Warehouse, new_risks_df: DataFrame) -> DataFrame:
    if not (risk_count := new_risks_df.count()):
        return _empty_table(warehouse, "migration_risk")
    indexed_migrations_df = links.index_first_migrations(
        warehouse["migrations"], risk_count * links.MIGRATIONS_PER_RISK
    )
    return links.risk_rows(
        links.build_risk_links(
            links.select_linkable_risks(new_risks_df),
            indexed_migrations_df,
            _get_max_id(warehouse, "migration_risk"),
        )
    )


def _build_impact_links(
    warehouse: Warehouse, new_migrations_df: DataFrame
) -> DataFrame:
    """Assign new migrations to impacts round-robin, up to the same per-impact link limit as a full load."""
    if new_migrations_df.isEmpty():
        return _empty_table(warehouse, "migration_impact")
    assignments_df = links.assign_impacts_round_robin(
        warehouse["impacts"], links.index_migrations(new_migrations_df), after=0
    ).filter("linked")
    assignments_df = lookup_join(
        assignments_df,
        warehouse["migration_impact"].groupBy("impact_id").count(),
        "impact_id",
    ).fillna(0, "count")
    within_limit_df = assignments_df.filter(
        F.col("count") + F.col("turn") <= links.MIGRATIONS_PER_IMPACT
    )
    return links.select_impact_rows(
        assign_ids(
            within_limit_df,
            ["migration_id"],
            "id",
            _get_max_id(warehouse, "migration_impact"),
        )
    )


def merge_deliveries(
    tables: Tables, clean_dfs: Mapping[str, DataFrame], out_dir: str
) -> Snapshot:
    """Publish an increment from the cleaned datasets and return its snapshot.

    The snapshot also contains ``unmatched_figures``, the incoming statistics that matched no country, and
    ``figure_outcomes``, the merge outcomes of the rest.
    """
    spark = tables.spark
    ledger = Ledger(tables.spark, out_dir)
    base_warehouse = Warehouse.published(spark, out_dir) or Warehouse.of_tables(tables)
    geography, new_risks_df = run_concurrently(
        spark,
        lambda: _build_new_geography(base_warehouse, clean_dfs["countries"]),
        lambda: _build_new_risks(base_warehouse, clean_dfs["derived_risks"]),
    )
    updated_warehouse = base_warehouse.adding(**geography)
    incoming_stats_df = stage(
        with_country_id(
            union_statistic_feeds(clean_dfs["statistics"], clean_dfs["demographics"]),
            updated_warehouse,
        )
    )
    statistic_changes, (new_profiles_df, survey_load) = run_concurrently(
        spark,
        lambda: compute_statistic_changes(
            incoming_stats_df,
            base_warehouse["global_statistics"],
            ledger.statistic_feeds(tables),
        ),
        lambda: _build_survey_increment(updated_warehouse, ledger, clean_dfs["survey"]),
    )
    updated_warehouse = updated_warehouse.adding(**survey_load.tables)
    risk_links_df, impact_links_df = run_concurrently(
        spark,
        lambda: _build_risk_links(updated_warehouse, new_risks_df),
        lambda: _build_impact_links(updated_warehouse, survey_load.migrations),
    )
    inserts_by_table = {
        **geography,
        "risks": new_risks_df.drop("cause"),
        "global_statistics": statistic_changes.added,
        **survey_load.tables,
        "migration_risk": risk_links_df,
        "migration_impact": impact_links_df,
    }
    changes = [
        *inserts(inserts_by_table),
        survey_load.status_updates,
        BulkChange("global_statistics", "Update", statistic_changes.restated),
    ]
    inserts_by_table["audit"] = build_bulk_audit_log(
        changes, after=_get_max_id(base_warehouse, "audit")
    )
    auxiliary_tables = {
        "profiles": new_profiles_df,
        "statistic_feeds": statistic_changes.feeds,
        "figure_outcomes": statistic_changes.outcomes,
        "unmatched_figures": incoming_stats_df.filter(
            F.col("country_id").isNull()
        ).drop("country_id", "matched_by"),
    }
    with new_edition(spark, f"{out_dir}/{WAREHOUSE_DIR}") as snapshot:
        run_concurrently(
            spark,
            lambda: write_increment(
                snapshot,
                tables.folder,
                inserts_by_table,
                {"global_statistics": statistic_changes.restated},
            ),
            lambda: snapshot.write(tables=auxiliary_tables),
        )
    return snapshot
