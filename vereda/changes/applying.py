"""Apply validated calls to produce the updated table, its audit rows and the rejected calls."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.changes.judging import filter_by_outcome
from vereda.concurrency import map_concurrently
from vereda.functions.codes import decode
from vereda.operators.dedup import keep_last
from vereda.operators.frames import highest, union_all
from vereda.operators.numbering import assign_ids
from vereda.storage.scratch import stage
from vereda.warehouse.audit import accepted, build_call_audit_entries
from vereda.warehouse.model import STORAGE_MAPPINGS
from vereda.warehouse.schema import TABLES


def with_defaults(inserts_df: DataFrame, table_name: str) -> DataFrame:
    """Add the table columns missing from the inserts with their defaults. ``created_at`` defaults to ``called_at``."""
    fields = TABLES[table_name].fields if table_name in TABLES else ()
    defaults = {field.name: F.lit(field.default).cast(field.type) for field in fields}
    if "created_at" in defaults:
        defaults["created_at"] = F.col("called_at")
    return inserts_df.withColumns(
        {
            column: value
            for column, value in defaults.items()
            if column not in inserts_df.columns
        }
    )


@dataclass(frozen=True)
class TableChanges:
    """Validated calls on one warehouse or storage table. The first column of ``rows`` is the primary key."""

    name: str
    rows: DataFrame
    inserts: DataFrame | None = None
    updates: DataFrame | None = None
    deletes: DataFrame | None = None

    @property
    def key(self) -> str:
        return self.rows.columns[0]

    def _batches(self) -> dict[str, DataFrame]:
        batches = {
            "inserts": self.inserts,
            "updates": self.updates,
            "deletes": self.deletes,
        }
        return {
            action: batch_df
            for action, batch_df in batches.items()
            if batch_df is not None
        }

    def settled(self) -> "TableChanges":
        """Materialize the validation results and assign IDs to accepted inserts in call order."""
        batches = self._batches()

        def materialize_batch(action: str) -> DataFrame:
            if action != "inserts":
                return stage(batches[action])
            is_inserted = F.col("outcome") == "inserted"
            return assign_ids(
                batches[action],
                ["call_id"],
                self.key,
                highest(self.rows, self.key),
                only=is_inserted,
            )

        return replace(
            self, **map_concurrently(self.rows.sparkSession, batches, materialize_batch)
        )

    def survivors(self) -> DataFrame:
        """Return the non-deleted existing rows with their latest accepted update applied and an ``updates`` count."""
        df = self.rows
        if self.deletes is not None:
            df = df.join(filter_by_outcome(self.deletes, "deleted"), self.key, "anti")
        if self.updates is None:
            return df.withColumn("updates", F.lit(0).cast("bigint"))
        update_cols = [
            column for column in df.columns[1:] if column in self.updates.columns
        ]
        new_values = [F.col(column).alias(f"new_{column}") for column in update_cols]
        accepted_df = filter_by_outcome(self.updates, "updated").select(
            self.key, "call_id", *new_values
        )
        joined_df = df.join(
            keep_last(accepted_df, [self.key], "call_id", updates=F.count("*")),
            self.key,
            "left",
        )
        # Avoid coalesce here because an update may set a column to null.
        is_updated = F.col("updates").isNotNull()
        merged_values = {
            column: F.when(is_updated, F.col(f"new_{column}")).otherwise(F.col(column))
            for column in update_cols
        }
        return joined_df.withColumns(merged_values).select(
            *df.columns, F.coalesce("updates", F.lit(0)).alias("updates")
        )

    def result(self) -> DataFrame:
        """Return the table with all accepted calls applied. Call ``settled`` first to assign IDs to inserts."""
        remaining_df = self.survivors().drop("updates")
        if self.inserts is None:
            return remaining_df
        inserted_df = with_defaults(
            filter_by_outcome(self.inserts, "inserted"), self.name
        )
        return remaining_df.unionByName(inserted_df.select(*remaining_df.columns))

    def verdicts(self) -> DataFrame:
        """Return all calls with their ``outcome``. Inserts have a null key until ``settled`` assigns IDs."""
        calls_df = union_all(self._batches().values())
        return (
            calls_df
            if self.key in calls_df.columns
            else calls_df.withColumn(self.key, F.lit(None).cast("bigint"))
        )

    def refused(self) -> DataFrame:
        """Return the rejected calls, with the reason in ``outcome``."""
        return self.verdicts().filter(~accepted())

    def audit_entries(self) -> DataFrame:
        """Build audit rows without IDs. Rows of a shared storage table are logged under the table for their kind."""
        table_by_kind = {
            mapping.kind: name
            for name, mapping in STORAGE_MAPPINGS.items()
            if mapping.table == self.name
        }
        return build_call_audit_entries(
            self.verdicts(), decode("kind", table_by_kind, self.name), self.key
        )
