"""Process admin calls: catalog and statistic inserts, country updates and deletes, and reads by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.changes import judging
from vereda.changes.applying import TableChanges
from vereda.functions.codes import decode
from vereda.operators.bloom import apply_bloom_filter
from vereda.operators.dedup import flag_first, keep_first
from vereda.operators.frames import union_all, union_tagged
from vereda.operators.joins import flag_key_exists, lookup_join
from vereda.operators.numbering import with_previous_value
from vereda.sources.tables import Tables
from vereda.storage.scratch import stage
from vereda.vocabulary import IMPACT_TYPES, RISK_TYPES
from vereda.warehouse.constraints import Constraints
from vereda.warehouse.model import CATALOG_TABLES, MAX_NAME_LENGTHS, Warehouse
from vereda.warehouse.schema import TABLES, get_referencing_columns

# Inclusive range of years that a call may store.
VALID_YEAR_RANGE = (1901, 2155)

_READABLE_KINDS = ("region", "category", "motive", "risk", "impact")
# Columns returned by read calls. Each read populates only those present in its table.
_RECORD_COLUMNS = """name iso_code region_id type year parent_id migrant_id destination_country_id motive_id period_id
    migration_status country_id total_migrants world_percentage source""".split()


def _get_distinct_calls(tables: Tables, procs: list[str], *arg_cols: str) -> DataFrame:
    """Return the calls to the given procedures, deduplicating repeated deliveries."""
    calls_df = tables["admin_calls"].filter(F.col("proc").isin(procs))
    return stage(
        calls_df.select("call_id", "called_at", "db_user", "proc", *arg_cols).distinct()
    )


def _violates_rule(rule: Column) -> Column:
    """Return a condition that is true when ``rule`` is false or null."""
    return ~rule.eqNullSafe(True)


def validate_entry_inserts(tables: Tables) -> TableChanges:
    """Validate catalog inserts against the rules for their kind, nulling out arguments that do not apply to it."""
    calls_df = _get_distinct_calls(
        tables,
        [f"create_{kind}" for kind in CATALOG_TABLES],
        "name",
        "type",
        "year",
        "entry_id",
    )
    catalog_df = tables["catalog_entries"]
    kind = F.col("kind")
    arguments = {
        "name": F.when(kind != "period", F.col("name")),
        "type": F.when(kind.isin("risk", "impact"), F.col("type")),
        "year": F.when(kind == "period", F.col("year")),
        "parent_id": F.when(kind == "motive", F.col("entry_id")),
    }
    calls_df = (
        calls_df.withColumn("kind", F.substring_index("proc", "_", -1))
        .withColumns(arguments)
        .drop("entry_id")
    )

    unique_kinds = [
        entry_kind
        for entry_kind, table_name in CATALOG_TABLES.items()
        if TABLES[table_name].unique
    ]
    unique_key = F.when(kind.isin(unique_kinds), F.lower("name")).alias("claim")
    is_valid_length = F.length("name") <= decode(kind, MAX_NAME_LENGTHS)
    checked_df = flag_first(
        calls_df.withColumn("claim", F.when(is_valid_length, unique_key)),
        ["kind", "claim"],
        "call_id",
        "first",
    )
    checked_df = flag_key_exists(
        checked_df, catalog_df.select("kind", unique_key).distinct(), "taken"
    )
    checked_df = flag_key_exists(
        checked_df,
        catalog_df.filter(kind == "category").selectExpr("entry_id AS parent_id"),
        "has_parent",
    )
    is_valid_type = F.when(kind == "risk", F.col("type").isin(*RISK_TYPES)).otherwise(
        F.col("type").isin(*IMPACT_TYPES)
    )
    outcome = (
        F.when((kind != "period") & _violates_rule(is_valid_length), "bad_name")
        .when(kind.isin("risk", "impact") & _violates_rule(is_valid_type), "bad_type")
        .when(
            (kind == "period")
            & _violates_rule(F.col("year").between(*VALID_YEAR_RANGE)),
            "bad_year",
        )
        .when(F.col("parent_id").isNotNull() & ~F.col("has_parent"), "bad_category")
        .when(
            F.col("claim").isNotNull() & (F.col("taken") | ~F.col("first")), "duplicate"
        )
        .otherwise("inserted")
    )
    return TableChanges(
        "catalog_entries",
        catalog_df,
        inserts=checked_df.select(*calls_df.columns, outcome.alias("outcome")),
    )


def validate_statistic_inserts(tables: Tables) -> TableChanges:
    """Validate statistic inserts, rounding ``world_percentage`` to the precision of the target column."""
    table = TABLES["global_statistics"]
    calls_df = _get_distinct_calls(tables, ["create_statistic"], *table.columns[1:])
    rounded_pct = F.col("world_percentage").try_cast(
        table.field("world_percentage").type
    )
    outcome = (
        F.when(_violates_rule(F.col("year").between(*VALID_YEAR_RANGE)), "bad_year")
        .when(~F.col("has_country"), "bad_country")
        .when(
            F.col("world_percentage").isNotNull() & rounded_pct.isNull(),
            "bad_percentage",
        )
        .when(F.length("source") > table.field("source").max_length, "bad_source")
        .otherwise("inserted")
    )
    checked_df = flag_key_exists(
        calls_df, tables["countries"].select("country_id"), "has_country"
    )
    validated_df = checked_df.withColumns(
        {"outcome": outcome, "world_percentage": rounded_pct}
    ).drop("has_country")
    return TableChanges(
        "global_statistics", tables["global_statistics"], inserts=validated_df
    )


def validate_country_changes(tables: Tables) -> TableChanges:
    """Validate country renames and deletes against the table state at the time of each call."""
    warehouse = Warehouse.of_tables(tables)
    countries_df = tables["countries"]
    calls_df = _get_distinct_calls(
        tables, ["update_country", "delete_country"], "country_id", "name"
    )
    deletes_df = calls_df.filter(F.col("proc") == "delete_country").drop("name")
    reference_dfs = [
        judging.references_from_rows(warehouse[child], column)
        for child, column in get_referencing_columns("countries")
    ]
    deletions_df = judging.resolve_deletes(
        countries_df, "country_id", deletes_df, reference_dfs
    )
    renames_df = calls_df.filter(F.col("proc") == "update_country")
    updates_df = stage(
        judging.validate_updates(
            Constraints.of(warehouse, "countries"), renames_df, deletions_df
        )
    )

    name_key_cols = {
        "scope": F.lit("countries"),
        "member": F.col("country_id"),
        "name": F.lower("name"),
    }
    delete_events_df = deletions_df.dropna(subset="deleted_by").selectExpr(
        "country_id", "deleted_by AS call_id"
    )
    name_changes_df = union_all(
        [judging.filter_by_outcome(updates_df, "updated"), delete_events_df]
    ).withColumns(name_key_cols)
    updates_df = judging.reject_duplicate_names(
        updates_df, countries_df.withColumns(name_key_cols), name_changes_df
    )
    return TableChanges(
        "countries",
        countries_df,
        updates=updates_df,
        deletes=judging.validate_deletes(deletes_df, deletions_df),
    )


def with_old_names(changes: TableChanges) -> DataFrame:
    """Return the materialized country calls with ``old_name``, the country's name just before each call."""
    is_renamed = F.col("outcome") == "updated"
    calls_df = with_previous_value(
        changes.verdicts(), "country_id", "call_id", "name", is_renamed, "renamed_to"
    )
    calls_df = lookup_join(
        calls_df,
        changes.rows.selectExpr("country_id", "name AS stored_name"),
        "country_id",
    )
    is_found = F.col("outcome") != "not_found"
    return calls_df.withColumn(
        "old_name", F.when(is_found, F.coalesce("renamed_to", "stored_name"))
    )


def resolve_read_calls(tables: Tables) -> DataFrame:
    """Return each read call with the ``row_id`` and columns of its matching row, if any."""
    catalog_df = tables["catalog_entries"]
    periods_df = keep_first(
        catalog_df.filter(F.col("kind") == "period"), ["year"], "entry_id"
    )
    # Procedure -> (argument column, source DataFrame, join key in the source).
    read_specs = {
        "read_country": ("country_id", tables["countries"], "country_id"),
        **{
            f"read_{kind}": (
                "entry_id",
                catalog_df.filter(F.col("kind") == kind),
                "entry_id",
            )
            for kind in _READABLE_KINDS
        },
        "read_period": ("year", periods_df, "year"),
        "read_migration": ("migration_id", tables["migrations"], "migration_id"),
        "read_statistic": ("statistic_id", tables["global_statistics"], "id"),
    }
    join_key = F.coalesce(
        *(
            F.when(F.col("proc") == proc, F.col(arg_col))
            for proc, (arg_col, _, _) in read_specs.items()
        )
    )
    calls_df = (
        tables["admin_calls"]
        .filter(F.col("proc").isin(*read_specs))
        .select("call_id", "proc", join_key.alias("key"))
    )
    calls_df = stage(calls_df.distinct())

    def build_lookup(proc: str, df: DataFrame, key_col: str) -> DataFrame:
        keyed_df = df.select(
            F.col(key_col).alias("key"), F.col(df.columns[0]).alias("row_id"), "*"
        )
        is_large = proc in ("read_migration", "read_statistic")
        return (
            apply_bloom_filter(
                keyed_df, calls_df.filter(F.col("proc") == proc).select("key")
            )
            if is_large
            else keyed_df
        )

    records_df = union_tagged(
        {
            proc: build_lookup(proc, df, key_col)
            for proc, (_, df, key_col) in read_specs.items()
        },
        "proc",
    )
    return lookup_join(calls_df, records_df, "proc", "key").select(
        "call_id", "proc", "row_id", *_RECORD_COLUMNS
    )
