"""Data sources for the dashboard pages: either the live warehouse or its exported views."""

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently
from vereda.operators.frames import create_literal_df
from vereda.reports import views
from vereda.reports.publishing import EXPORTS
from vereda.sources.csv_tables import read_csv
from vereda.storage import files
from vereda.storage.editions import Snapshot, get_latest_snapshot
from vereda.warehouse.model import Warehouse

log = logging.getLogger(__name__)


class LiveViews:
    """Dashboard page inputs computed directly from a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.statistics = warehouse

    @property
    def motives(self) -> DataFrame:
        return views.motives(self.statistics)

    @property
    def origins(self) -> DataFrame:
        return views.asylum_totals(self.statistics)

    @property
    def risks(self) -> DataFrame:
        return views.risks(self.statistics)


def _export_row_order() -> Column:
    """Return a sort key that reproduces a view's write order: by task, then file, then line."""
    file_name = F.input_file_name()
    part_file_pattern = r"part-(\d+)-[^/]*-c(\d+)[^/]*$"
    task_id, file_index = (
        F.regexp_extract(file_name, part_file_pattern, group).try_cast("bigint")
        for group in (1, 2)
    )
    return (
        F.coalesce((task_id * 1024 + file_index) * 2**33, F.lit(0))
        + F.monotonically_increasing_id() % 2**33
    )


class ExportedViews:
    """Dashboard page inputs read only from CSV exports.

    ``folder`` contains either export snapshots or the exports themselves as ``<view>/`` or ``<view>.csv``.
    Missing exports are treated as empty, as are any that ``states`` has found unreadable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.edition = get_latest_snapshot(spark, folder) or Snapshot(spark, folder)
        self._views: dict[str, DataFrame] = {}

    def _path(self, name: str) -> str | None:
        candidate_paths = (
            self.edition.last_good(name),
            f"{self.edition.folder}/{name}.csv",
        )
        return next(
            (
                path
                for path in candidate_paths
                if path and files.exists(self.spark, path)
            ),
            None,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._views:
            path, (schema, measure) = self._path(name), EXPORTS[name]
            empty_df = create_literal_df(self.spark, [], schema)
            self._views[name] = (
                read_csv(self.spark, path, schema, required=[measure])
                if path
                else empty_df
            )
        return self._views[name]

    def states(self) -> Mapping[str, str]:
        """Scan each export and return its state: ``ok``, ``empty``, ``absent`` or ``unreadable``."""

        def check_export(name: str) -> str:
            try:
                return (
                    "absent"
                    if self._path(name) is None
                    else "ok" if self[name].count() else "empty"
                )
            except Exception:
                log.exception("the export %s cannot be read", name)
                self._views[name] = create_literal_df(
                    self.spark, [], EXPORTS[name].schema
                )
                return "unreadable"

        return map_concurrently(self.spark, EXPORTS, check_export)

    @property
    def motives(self) -> DataFrame:
        return self["vw_top_motives"]

    @property
    def origins(self) -> DataFrame:
        return self["vw_origin_countries"]

    @property
    def risks(self) -> DataFrame:
        return self["vw_migrant_risks"]

    @cached_property
    def statistics(self) -> Warehouse:
        """Reconstruct the comparison view's two source tables, using the country name as ``country_id``.

        Tied rows were exported in ``id`` order, so row position replaces the original ``id`` as the tiebreaker.
        """
        comparison_df = self["vw_international_comparison"].withColumnRenamed(
            "destination_country", "country_id"
        )
        tables = {
            "global_statistics": comparison_df.withColumn("id", _export_row_order()),
            "countries": comparison_df.selectExpr(
                "country_id", "country_id AS name"
            ).distinct(),
        }
        return Warehouse(self.spark, tables.__getitem__)


PageInputs = LiveViews | ExportedViews


def get_page_inputs(
    spark: SparkSession, data_dir: str, exports_dir: str | None
) -> PageInputs:
    """Return page inputs from ``exports_dir`` if given (reading no warehouse tables), otherwise from the warehouse."""
    return (
        ExportedViews(spark, exports_dir)
        if exports_dir
        else LiveViews(Warehouse.open(spark, data_dir))
    )
