"""Split the stored warehouse into valid rows and rows that a database enforcing the constraints would reject.

Parent tables are validated first, so a rejection can cascade from a region all the way to a link. Only the
ids of rejected rows, a small set, are passed from one table to the next.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently
from vereda.operators.frames import create_literal_df, union_all
from vereda.sources.tables import Tables
from vereda.storage.editions import Snapshot, new_edition
from vereda.storage.scratch import stage
from vereda.warehouse.constraints import Constraints, with_typed_entry_key
from vereda.warehouse.model import CATALOG_TABLES, LINK_TABLES, STORED_TABLES, Warehouse
from vereda.warehouse.schema import AUDITED_TABLES, depth

REPORT_SCHEMA = "table_name string, kept bigint, refused bigint"


def refusals(tables: Tables) -> dict[str, DataFrame]:
    """Return the ``row_id`` and ``reason`` of every rejected row, for each of the six stored tables."""
    warehouse, rejections = Warehouse.of_tables(tables), {}

    def find_rejections(name: str) -> DataFrame:
        return stage(
            Constraints.of(warehouse, name).refusals(
                lambda parent: rejections[parent].select("row_id")
            )
        )

    names = sorted(
        (name for name in AUDITED_TABLES if name not in LINK_TABLES.values()), key=depth
    )
    for _, names_at_depth in groupby(names, key=depth):
        rejections |= map_concurrently(tables.spark, names_at_depth, find_rejections)

    rejections["catalog_entries"] = union_all(
        rejections[name] for name in CATALOG_TABLES.values()
    )
    rejected_entries_df = tables["catalog_entries"].join(
        rejections["catalog_entries"], F.col("entry_id") == F.col("row_id"), "semi"
    )
    rejected_parent_keys = {
        "migrations": rejections["migrations"].select("row_id"),
        "catalog_entries": with_typed_entry_key(rejected_entries_df).select(
            "typed_entry"
        ),
    }
    rejections["migration_links"] = stage(
        Constraints.of_stored_links(tables).refusals(rejected_parent_keys.get)
    )
    return {name: rejections[name] for name in STORED_TABLES}


def publish_with_quarantine(
    tables: Tables, rejections: Mapping[str, DataFrame], out_dir: str | None
) -> Snapshot:
    """Publish valid rows in the stored layout, rejected rows as ``refused_<table>``, and a ``report`` of row counts."""
    outputs = {}
    for name, rejected_df in rejections.items():
        key = tables[name].columns[0]
        outputs[name] = tables[name].join(rejected_df.toDF(key, "reason"), key, "anti")
        outputs[f"refused_{name}"] = tables[name].join(
            rejected_df.toDF(key, "reason"), key
        )
    with new_edition(tables.spark, out_dir) as snapshot:
        snapshot.write(tables=outputs)
        counts = [
            (name, snapshot.written[name], snapshot.written[f"refused_{name}"])
            for name in rejections
        ]
        snapshot.write(
            csv={"report": create_literal_df(tables.spark, counts, REPORT_SCHEMA)}
        )
    return snapshot
