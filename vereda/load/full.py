"""Load all clean files into a new, empty warehouse."""

from collections.abc import Callable, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.clean.catalogs import STATIC_KINDS
from vereda.clean.survey import PROFILE_COLUMNS
from vereda.concurrency import run_concurrently
from vereda.load import dimensions, links, statistics
from vereda.load.survey import build_survey_load
from vereda.operators.frames import highest, count_rows_by_frame, union_all
from vereda.storage.editions import Snapshot
from vereda.storage.scratch import stage
from vereda.warehouse.audit import BulkChange, build_bulk_audit_log, inserts
from vereda.warehouse.model import LOADED, Warehouse
from vereda.warehouse.schema import AUDITED_TABLES, TABLES, depth


class _WarehouseLoader:
    """Builds each table and its rejected rows from the clean files and the previously built tables."""

    def __init__(self, spark: SparkSession, clean: Mapping[str, DataFrame]):
        self.clean = clean
        self.tables: dict[str, DataFrame] = {}
        self.rejected: dict[str, DataFrame] = {}
        self.ledger: dict[str, DataFrame] = {}
        self.updates: list[BulkChange] = []
        self.so_far = Warehouse(spark, self.tables.__getitem__)

    def geography(self) -> None:
        geography_load = dimensions.geography(self.clean["countries"])
        self.tables.update(
            regions=geography_load.regions, countries=geography_load.countries
        )
        self.rejected["rejected_countries"] = geography_load.rejected

    def catalogs(self) -> None:
        validated_df = stage(
            dimensions.validate_catalog(
                union_all(self.clean[kind] for kind in STATIC_KINDS)
            )
        )
        self.tables.update(dimensions.build_catalog_tables(validated_df))
        self.rejected["rejected_catalog_entries"] = validated_df.filter(
            F.col("reason").isNotNull()
        )

    def derived_risks(self) -> DataFrame:
        new_risks_df = dimensions.build_new_risks(
            self.clean["derived_risks"], highest(self.tables["risks"], "risk_id")
        )
        self.tables["risks"] = self.tables["risks"].unionByName(
            new_risks_df.drop("cause")
        )
        return links.select_linkable_risks(new_risks_df)

    def statistics(self) -> None:
        statistics_df = statistics.union_statistic_feeds(
            self.clean["statistics"], self.clean["demographics"]
        )
        numbered_df = statistics.with_new_ids(
            statistics.with_country_id(statistics_df, self.so_far), after=0
        )
        self.tables["global_statistics"] = statistics.select_statistic_rows(numbered_df)
        self.rejected["rejected_statistics"] = numbered_df.filter(
            F.col("country_id").isNull()
        ).select(*statistics_df.columns)
        self.ledger["statistic_feeds"] = statistics.select_feed_records(numbered_df)

    def survey(self) -> links.IndexedMigrations:
        periods_df = self.tables["periods"]
        survey_load = build_survey_load(
            self.clean["survey"], self.so_far, highest(periods_df, "period_id"), 0, 0
        )
        self.tables.update(
            survey_load.tables, periods=periods_df.unionByName(survey_load.periods)
        )
        self.rejected["rejected_migrations"] = survey_load.without_migration
        self.ledger["profiles"] = self.clean["survey"].select(*PROFILE_COLUMNS)
        self.updates.append(survey_load.status_updates)
        # New migration ids are consecutive from 1, so positions can be derived without a sort.
        positions_df = survey_load.migrations.select(
            "migration_id", (F.col("migration_id") - 1).alias("position")
        )
        return links.IndexedMigrations(positions_df, survey_load.migrations.count())

    def bridges(
        self, risks_df: DataFrame, migration_index: links.IndexedMigrations
    ) -> None:
        self.tables["migration_risk"] = links.risk_rows(
            links.build_risk_links(risks_df, migration_index, after=0)
        )
        self.tables["migration_impact"] = links.select_impact_rows(
            links.assign_impacts_round_robin(
                self.tables["impacts"], migration_index, after=0
            )
        )


def write_warehouse(
    snapshot: Snapshot,
    clean: Mapping[str, DataFrame],
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Write the fourteen tables in dependency order and verify their row counts against the written files.

    Also writes the ``rejected_*`` rows, and the ``statistic_feeds`` and ``profiles`` state that an incremental
    refresh resumes from. ``on_written`` is called with the name of each completed table.
    """
    spark = snapshot.spark
    loader = _WarehouseLoader(spark, clean)
    run_concurrently(spark, loader.geography, loader.catalogs)
    risks_df, migration_index, _ = run_concurrently(
        spark, loader.derived_risks, loader.survey, loader.statistics
    )
    loader.bridges(risks_df, migration_index)

    for _, names in groupby(sorted(AUDITED_TABLES, key=depth), key=depth):
        batch = {name: loader.tables[name] for name in names}
        snapshot.write(tables=batch)
        for name in batch if on_written else ():
            on_written(name)
    warehouse = Warehouse.of_edition(snapshot)
    audit_df = build_bulk_audit_log(
        [*inserts({name: warehouse[name] for name in AUDITED_TABLES}), *loader.updates]
    )
    snapshot.write(tables={"audit": audit_df, **loader.rejected, **loader.ledger})
    for name, actual_count in count_rows_by_frame(
        {name: warehouse[name] for name in TABLES}, "table_name"
    ).collect():
        if actual_count != snapshot.written[name]:
            raise RuntimeError(
                f"{snapshot.written[name]} rows were written to {name}, but it holds {actual_count}"
            )
    snapshot.add_note(LOADED)
