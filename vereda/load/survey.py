"""Transform each clean survey row into a migrant record and its migration record."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.concurrency import run_concurrently
from vereda.functions.codes import in_range_or_default
from vereda.functions.text import normalize_name, trim_whitespace
from vereda.operators.joins import lookup_join
from vereda.operators.numbering import assign_ids
from vereda.storage.scratch import stage
from vereda.vocabulary import DEFAULT_AGE, INITIAL_STATUS, MAX_AGE
from vereda.warehouse import members
from vereda.warehouse.audit import BulkChange
from vereda.warehouse.model import Warehouse
from vereda.warehouse.schema import TABLES


@dataclass(frozen=True)
class SurveyLoad:
    """The survey ``rows`` with all ids resolved, and the new rows for the three target tables."""

    rows: DataFrame
    periods: DataFrame
    migrants: DataFrame
    migrations: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {
            "periods": self.periods,
            "migrants": self.migrants,
            "migrations": self.migrations,
        }

    @property
    def without_migration(self) -> DataFrame:
        return self.rows.filter(F.col("migration_id").isNull())

    @property
    def status_updates(self) -> BulkChange:
        """Migrations audited as updates because their status differs from the initial in-transit status."""
        return BulkChange(
            "migrations",
            "Update",
            self.migrations.filter(F.col("migration_status") != INITIAL_STATUS),
        )


def _resolve_period_ids(
    profiles_df: DataFrame, warehouse: Warehouse, last_period_id: int
) -> DataFrame:
    """Map each survey year to a period id. Years without a period get new ids in order of first appearance."""
    years_df = profiles_df.groupBy(F.col("year").alias("label")).agg(
        F.min("first_answer_id").alias("first_seen")
    )
    joined_df = years_df.join(
        members.build_id_lookup(warehouse["periods"], F.col("year")), "label", "left"
    )
    # There is only one row per year, so an unpartitioned window is safe.
    new_id = last_period_id + F.count_if(F.col("member_id").isNull()).over(
        Window.orderBy("first_seen")
    )
    return stage(
        joined_df.select("label", F.coalesce("member_id", new_id).alias("period_id"))
    )


def _resolve_label_ids(
    df: DataFrame,
    id_col: str,
    label: Column,
    lookup_df: DataFrame,
    default: int | None = None,
) -> DataFrame:
    joined_df = lookup_join(
        df.withColumn("label", label), lookup_df.toDF("label", id_col), "label"
    )
    return joined_df.withColumn(id_col, F.coalesce(id_col, F.lit(default))).drop(
        "label"
    )


def build_survey_load(
    profiles_df: DataFrame,
    warehouse: Warehouse,
    last_period_id: int,
    last_migrant_id: int,
    last_migration_id: int,
    unknown_destination: int | None = None,
) -> SurveyLoad:
    """Resolve the clean survey's labels to foreign keys and assign new ids after the given last ids.

    Unknown countries default to the home country; ``unknown_destination`` overrides this for
    destinations. Nothing is loaded without a home country. A row with no resolved motive produces
    a migrant only. The survey does not collect age, so ``DEFAULT_AGE`` is used unless an ``age`` column is added.
    """
    defaults, periods_df = run_concurrently(
        warehouse.spark,
        lambda: members.get_default_ids(warehouse),
        lambda: _resolve_period_ids(profiles_df, warehouse, last_period_id),
    )
    home_country_id = defaults["country"]
    country_lookup_df = members.build_country_lookup(warehouse)
    default_destination_id = (
        home_country_id if unknown_destination is None else unknown_destination
    )
    df = profiles_df.filter(F.lit(home_country_id is not None))
    for lookup_args in (
        (
            "origin_country_id",
            normalize_name("origin_country"),
            country_lookup_df,
            home_country_id,
        ),
        (
            "destination_country_id",
            normalize_name("destination_country"),
            country_lookup_df,
            default_destination_id,
        ),
        (
            "socioeconomic_level_id",
            trim_whitespace("socioeconomic_level"),
            members.build_level_lookup(warehouse),
            defaults["level"],
        ),
        (
            "motive_id",
            trim_whitespace("motive"),
            members.build_motive_lookup(warehouse),
            defaults["motive"],
        ),
        ("period_id", F.col("year"), periods_df),
    ):
        df = _resolve_label_ids(df, *lookup_args)

    df = assign_ids(df, ["first_answer_id"], "migrant_id", last_migrant_id)
    if defaults["motive"] is None:
        df = assign_ids(
            df,
            ["migrant_id"],
            "migration_id",
            last_migration_id,
            only=F.col("motive_id").isNotNull(),
        )
    else:
        # Every row has a motive, so the two ids differ by a constant offset, which avoids a second sort.
        df = df.withColumn(
            "migration_id", F.col("migrant_id") - last_migrant_id + last_migration_id
        )
    df = df.withColumns(
        {
            "age": (
                in_range_or_default("age", 0, MAX_AGE, DEFAULT_AGE)
                if "age" in df.columns
                else F.lit(DEFAULT_AGE)
            ),
            "migration_status": F.col("status"),
            "created_at": F.lit(datetime.now(UTC)),
        }
    )
    migrant_columns = [
        column for column in TABLES["migrants"].columns if column != "created_at"
    ]
    migration_columns = [
        column for column in TABLES["migrations"].columns if column != "migrant_id"
    ]
    return SurveyLoad(
        rows=df.select("first_answer_id", *migrant_columns, *migration_columns),
        periods=df.filter(F.col("period_id") > last_period_id)
        .select("period_id", "year")
        .distinct(),
        migrants=df.select(*TABLES["migrants"].columns),
        migrations=df.filter(F.col("migration_id").isNotNull()).select(
            *TABLES["migrations"].columns
        ),
    )
