"""Validate renames and deletes of catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.changes import judging
from vereda.changes.applying import TableChanges
from vereda.changes.calls import batch_of
from vereda.functions.codes import decode
from vereda.operators.frames import union_all
from vereda.operators.joins import lookup_join
from vereda.sources.tables import Tables
from vereda.storage.scratch import stage
from vereda.warehouse.model import MAX_NAME_LENGTHS

# Levels and periods have no update or delete procedure.
MUTABLE_KINDS = ("region", "category", "motive", "risk", "impact")
UNIQUE_NAME_KINDS = ("region", "category")


def _get_referenced_entries(tables: Tables) -> DataFrame:
    """Return the kind and ID of each entry referenced by a country, migration or migration link."""
    reference_dfs = [
        tables["countries"].select(F.lit("region"), "region_id"),
        tables["migrations"].select(F.lit("motive"), "motive_id"),
        tables["migration_links"]
        .filter(F.col("kind").isin("risk", "impact"))
        .select("kind", "entry_id"),
    ]
    return union_all(df.toDF("kind", "entry_id") for df in reference_dfs).distinct()


def _resolve_catalog_deletes(
    tables: Tables, entries_df: DataFrame, deletes_df: DataFrame
) -> DataFrame:
    """Resolve catalog deletes. Categories go last because one can be deleted only after all of its motives."""
    is_category = F.col("kind") == "category"
    entry_refs_df = judging.references_from_rows(
        entries_df.join(_get_referenced_entries(tables), ["kind", "entry_id"], "semi"),
        "entry_id",
    )
    deletions_df = judging.resolve_deletes(
        entries_df.filter(~is_category), "entry_id", deletes_df, [entry_refs_df]
    )
    category_refs_df = judging.references_from_rows(
        entries_df.filter(F.col("kind") == "motive"), "parent_id", deletions_df
    )
    return deletions_df.unionByName(
        judging.resolve_deletes(
            entries_df.filter(is_category), "entry_id", deletes_df, [category_refs_df]
        )
    )


def validate_catalog_changes(tables: Tables) -> TableChanges:
    """Validate catalog updates and deletes against each kind's length, uniqueness and foreign key constraints."""
    catalog_df = tables["catalog_entries"]
    entries_df = catalog_df.filter(F.col("kind").isin(*MUTABLE_KINDS))
    deletes_df = batch_of(tables, "delete_entry")
    deletions_df = _resolve_catalog_deletes(tables, entries_df, deletes_df)
    entry_status_df = judging.with_deleted_by(entries_df, deletions_df).select(
        "entry_id", "kind", "deleted_by"
    )

    outcome = (
        F.when(
            F.col("kind").isNull() | (F.col("call_id") > F.col("deleted_by")),
            "not_found",
        )
        .when(F.length("name") <= decode("kind", MAX_NAME_LENGTHS), "updated")
        .otherwise("bad_name")
    )
    updates_df = lookup_join(
        batch_of(tables, "update_entry"), entry_status_df, "entry_id"
    ).withColumn("outcome", outcome)
    updates_df = stage(updates_df.drop("deleted_by"))

    def build_name_keys(df: DataFrame) -> DataFrame:
        name_key_cols = {
            "scope": F.col("kind"),
            "member": F.col("entry_id"),
            "name": F.lower("name"),
        }
        return df.filter(F.col("kind").isin(*UNIQUE_NAME_KINDS)).withColumns(
            name_key_cols
        )

    delete_events_df = entry_status_df.dropna(subset="deleted_by").withColumnRenamed(
        "deleted_by", "call_id"
    )
    name_changes_df = build_name_keys(
        union_all([judging.filter_by_outcome(updates_df, "updated"), delete_events_df])
    )
    return TableChanges(
        "catalog_entries",
        catalog_df,
        updates=judging.reject_duplicate_names(
            updates_df, build_name_keys(entries_df), name_changes_df
        ),
        deletes=lookup_join(
            judging.validate_deletes(deletes_df, deletions_df),
            entries_df.select("entry_id", "kind"),
            "entry_id",
        ),
    )
