"""Full refresh: six phases from raw source data to the dashboard exports.

Phases exchange data only through the snapshots they publish under one output folder, so any
phase can run on its own, and an interrupted run can resume from the phase that failed::

    raw/  ->  clean/  ->  warehouse/  ->  documents/
                                      ->  exports/
"""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.clean.catalogs import build_seed_entries
from vereda.clean.outputs import read_clean, write_clean
from vereda.concurrency import map_concurrently
from vereda.extract.files import FEEDS
from vereda.extract.raw import read_extracts, write_extracts
from vereda.load.full import write_warehouse
from vereda.reports.live_views import attach_warehouse
from vereda.reports.publishing import EXPORTS, export_dashboard_views, register_views
from vereda.reports.views import BASE_VIEWS
from vereda.sources.documents import publish_collections
from vereda.sources.landing import list_landing_folder
from vereda.sources.services import (
    ENDPOINTS,
    Transport,
    default_fetches,
    fetch_responses,
)
from vereda.sources.tables import Tables
from vereda.storage.catalog import SharedTables
from vereda.storage.editions import Snapshot, get_latest_snapshot, new_edition
from vereda.warehouse.model import WAREHOUSE_DIR, Warehouse
from vereda.warehouse.schema import TABLES
from vereda.warehouse.sharing import sync_shared_copy

log = logging.getLogger(__name__)

PHASES = ("extract", "clean", "load", "publish", "documents", "export")
OPTIONAL_PHASES = ("documents",)


class PhaseOutcome(NamedTuple):
    phase: str
    ok: bool
    seconds: float


class RefreshFailed(RuntimeError):
    """Raised when a required phase fails, chained from the original error. ``outcomes`` lists the phases that ran."""

    def __init__(self, outcomes: list[PhaseOutcome]):
        super().__init__(f"the {outcomes[-1].phase} phase failed")
        self.outcomes = outcomes


def select_phases(
    only: str | None = None, start: str | None = None, skip_documents: bool = False
) -> list[str]:
    """Return the phases to run: the single phase ``only``, or all phases from ``start`` onward."""
    for name in (only, start):
        if name is not None and name not in PHASES:
            raise ValueError(
                f"no phase is called {name!r}; choose from {', '.join(PHASES)}"
            )
    if only:
        return [only]
    return [
        name
        for name in PHASES[PHASES.index(start or PHASES[0]) :]
        if not (skip_documents and name == "documents")
    ]


def publish_shared_warehouse(
    spark: SparkSession, out_dir: str, shared_name: str
) -> None:
    """Share the current warehouse under ``out_dir`` and its views with other sessions. Only changes are written."""
    location = f"{out_dir}/live"
    written_tables = sync_shared_copy(
        out_dir, SharedTables(spark, shared_name, location)
    )
    log.info(
        "shared as %s; tables written: %s",
        attach_warehouse(spark, location),
        ", ".join(written_tables) or "none",
    )


@dataclass
class Refresh:
    """A refresh from the tables in ``data_dir`` into ``out_dir``. Each phase is implemented by the method of that name.

    If set, ``landing_dir`` (one folder of CSV files per feed) replaces the ``source_files`` table, and
    ``transport`` calls the live services instead of using recorded responses. With ``shared_name``, the publish phase
    also shares the warehouse and its views with other sessions under that name, storing the files in ``live/``.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    landing_dir: str | None = None
    transport: Transport | None = None
    on_table_written: Callable[[str], None] | None = None
    shared_name: str | None = None

    @cached_property
    def sources(self) -> dict[str, DataFrame]:
        tables = Tables(self.spark, self.data_dir)
        sources = {
            name: tables.or_empty(name) for name in ("api_responses", "source_files")
        }
        if self.transport:
            sources["api_responses"] = fetch_responses(
                default_fetches(self.spark), self.transport
            )
        if self.landing_dir:
            sources["source_files"] = list_landing_folder(self.spark, self.landing_dir)
        return sources

    def current(self, layer: str) -> Snapshot:
        """Return the latest published snapshot of an output layer, such as ``raw`` or ``clean``."""
        snapshot = get_latest_snapshot(self.spark, f"{self.out_dir}/{layer}")
        if snapshot is None:
            raise FileNotFoundError(
                f"nothing is published under {self.out_dir}/{layer}; run the phase that writes it"
            )
        return snapshot

    def absent_feeds(self) -> list[str]:
        """The APIs and file feeds from which nothing has come."""
        expected = [
            *(f"{api} service" for api in ENDPOINTS),
            *(f"{feed.name} feed" for feed in FEEDS),
        ]
        services_df = self.sources["api_responses"].select(
            F.concat("api", F.lit(" service")).alias("name")
        )
        feeds_df = self.sources["source_files"].select(F.concat("feed", F.lit(" feed")))
        present = (
            services_df.union(feeds_df)
            .filter(F.col("name").isin(expected))
            .agg(F.collect_set("name"))
            .first()[0]
        )
        return [name for name in expected if name not in present]

    def extract(self) -> None:
        with new_edition(self.spark, f"{self.out_dir}/raw") as raw_snapshot:
            write_extracts(raw_snapshot, self.sources)

    def clean(self) -> None:
        tables = Tables(self.spark, self.data_dir)
        catalog_df = (
            tables["catalog_entries"]
            if "catalog_entries" in tables
            else build_seed_entries(self.spark)
        )
        raw_snapshot = get_latest_snapshot(
            self.spark, f"{self.out_dir}/raw"
        ) or Snapshot(self.spark, f"{self.out_dir}/raw")
        with new_edition(self.spark, f"{self.out_dir}/clean") as snapshot:
            write_clean(snapshot, read_extracts(raw_snapshot), catalog_df)

    def load(self) -> None:
        clean_snapshot = self.current("clean")
        with new_edition(self.spark, f"{self.out_dir}/{WAREHOUSE_DIR}") as snapshot:
            write_warehouse(snapshot, read_clean(clean_snapshot), self.on_table_written)

    def warehouse(self) -> Warehouse:
        warehouse = Warehouse.published(self.spark, self.out_dir)
        if warehouse is None:
            raise FileNotFoundError(
                f"no warehouse is published under {self.out_dir}; run the load phase"
            )
        return warehouse

    def publish(self, views_to_count: Iterable[str] = tuple(BASE_VIEWS)) -> None:
        register_views(self.warehouse())
        map_concurrently(
            self.spark,
            views_to_count,
            lambda name: log.info("%s: %d rows", name, self.spark.table(name).count()),
        )
        if self.shared_name:
            publish_shared_warehouse(self.spark, self.out_dir, self.shared_name)

    def documents(self) -> None:
        _, failed = publish_collections(
            self.spark,
            TABLES,
            self.warehouse().__getitem__,
            f"{self.out_dir}/documents",
        )
        if failed:
            raise RuntimeError(f"not copied: {', '.join(failed)}")

    def export(self) -> None:
        snapshot = export_dashboard_views(self.warehouse(), f"{self.out_dir}/exports")
        if failed := [name for name in EXPORTS if name not in snapshot.written]:
            raise RuntimeError(f"not exported: {', '.join(failed)}")

    def run(
        self,
        only: str | None = None,
        start: str | None = None,
        skip_documents: bool = False,
        check_feeds: bool = True,
    ) -> list[PhaseOutcome]:
        """Run the selected phases in order. A failure raises ``RefreshFailed`` unless the phase is optional."""
        phases = select_phases(only, start, skip_documents)
        if check_feeds and "extract" in phases:
            for feed in self.absent_feeds():
                log.warning("nothing has come from the %s", feed)
        steps = {phase: getattr(self, phase) for phase in PHASES}
        outcomes = []
        if "export" in phases:
            # The export phase counts its views while writing them, so skip them here to avoid computing them twice.
            steps["publish"] = partial(
                self.publish, [name for name in BASE_VIEWS if name not in EXPORTS]
            )
        for phase in phases:
            start_time, error = time.monotonic(), None
            try:
                steps[phase]()
            except Exception as exc:
                error = exc
            outcomes.append(
                PhaseOutcome(phase, error is None, time.monotonic() - start_time)
            )
            if error is None:
                log.info("%s finished in %.1f s", phase, outcomes[-1].seconds)
            elif phase in OPTIONAL_PHASES:
                log.warning(
                    "%s failed after %.1f s and is left out: %s",
                    phase,
                    outcomes[-1].seconds,
                    error,
                )
            else:
                raise RefreshFailed(outcomes) from error
        return outcomes
