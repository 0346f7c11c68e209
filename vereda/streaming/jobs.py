"""Streaming jobs. Each processes all available data from a table in ``data_dir`` and returns its stored result.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
State is held in aggregations, so partial aggregation before the shuffle avoids skew from hot keys,
and results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.clean import incidents, stock, survey
from vereda.extract import files
from vereda.functions.text import trim_whitespace
from vereda.storage.scratch import workspace
from vereda.streaming.batch_table import sum_by_key, upsert_by_key
from vereda.streaming.runner import FILES_PER_BATCH, StreamRun
from vereda.vocabulary import STATUSES

_MICROSECONDS_PER_HOUR = 3_600_000_000


def _truncate_to_utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour. ``date_trunc`` would use the session time zone."""
    epoch_micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(_MICROSECONDS_PER_HOUR))
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to one task. ``current_timestamp`` is fixed
    per batch, even on replay, so a row is new if its minimum and maximum ``seen_at`` are equal.
    """
    grouped = stream_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _batch_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate from a column's min and max in a batch. Unlike a join, it enables file skipping."""
    low, high = batch_df.agg(
        F.min(column).cast("bigint"), F.max(column).cast("bigint")
    ).first()
    return F.col(column).between(
        *(F.lit(bound).cast(batch_df.schema[column].dataType) for bound in (low, high))
    )


def stream_stock_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the first-delivered stock record per corridor and year, and record unusable files."""
    run = StreamRun(spark, data_dir, out_dir, files_per_batch)
    deliveries = files.STOCK.blocks(run.source("source_files"))
    first = F.min(F.struct("file_id", "record_no", "total", "male", "female"))
    corridors = (
        stock.kept(files.stock(deliveries))
        .filter(F.col("origin").isNotNull())
        .groupBy(
            trim_whitespace("destination").alias("destination"),
            trim_whitespace("origin").alias("origin"),
            "year",
        )
        .agg(
            *(
                first[name].alias(name)
                for name in ("total", "male", "female", "file_id")
            ),
            F.count("*").alias("records"),
        )
    )
    table = run.table(
        "stock", corridors.schema, upsert_by_key(["destination", "origin", "year"])
    )
    run.sink("stock", corridors, "update", table.write)
    unusable_df = files.unusable_files(deliveries, files.STOCK)
    run.sink(
        "unusable_files",
        unusable_df,
        "append",
        run.table("unusable_files", unusable_df.schema).write,
    )
    run.catch_up()
    return table.read()


def stream_incident_tolls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Store cleaned, deduplicated incidents and maintain casualty totals per year and region."""
    run = StreamRun(spark, data_dir, out_dir, files_per_batch)
    new_incidents = _deduplicate_stream(
        incidents.normalize_reports(run.source("incident_reports")).select(
            *incidents.INCIDENT_COLUMNS
        )
    )
    keys = ["incident_year", "incident_region"]

    def aggregate_tolls(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column) for column in ("dead", "missing", "survivors")
        ]
        return df.groupBy(*keys).agg(F.count("*").alias("incidents"), *sums)

    incidents_table = run.table("incidents", new_incidents.schema)
    tolls_table = run.table(
        "tolls", aggregate_tolls(new_incidents).schema, sum_by_key(keys)
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        tolls_table.write(
            batch_id, aggregate_tolls(incidents_table.write(batch_id, batch_df))
        )

    run.sink("incidents", new_incidents, "update", write_batch)
    run.catch_up()
    return tolls_table.read()


def stream_migration_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each migration's status from the latest valid update issued, regardless of arrival order."""
    run = StreamRun(spark, data_dir, out_dir, files_per_batch)
    status = F.col("migration_status")
    latest_call = F.max(F.struct("call_id", "migration_status", "called_at"))
    updates = (
        run.source("change_calls")
        .filter(
            (F.col("proc") == "update_migration")
            & (status.isNull() | status.isin(*STATUSES))
        )
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("migration_id")
        .agg(
            latest_call["migration_status"].alias("migration_status"),
            latest_call["call_id"].alias("last_call_id"),
            latest_call["called_at"].alias("changed_at"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
    )
    # Look up each migration only in the batch where it first appears. ``stored`` stays null if there is no match.
    stored = F.struct(status.alias("stored_status")).alias("stored")
    migrations = run.tables["migrations"].select("migration_id", stored)
    update_columns = ["migration_status", "last_call_id", "changed_at"]

    def merge_updates(df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(column, "batch_id").alias(column) for column in update_columns
        ]
        return df.groupBy("migration_id").agg(
            F.max("stored").alias("stored"), *latest_values
        )

    table = run.table(
        "status",
        migrations.join(updates, "migration_id", "right").drop("is_new").schema,
        merge_updates,
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        with workspace(spark) as scratch:
            batch_df = scratch.stage(batch_df)
            new_df = batch_df.filter("is_new")
            matches = migrations.filter(
                _batch_range_filter(new_df, "migration_id")
            ).join(new_df, "migration_id", "semi")
            table.write(batch_id, batch_df.join(matches, "migration_id", "left"))

    run.sink("status", updates, "update", write_batch)
    run.catch_up()
    return (
        table.read()
        .dropna(subset="stored")
        .select("migration_id", "stored.stored_status", *update_columns)
    )


def stream_call_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain call and distinct caller counts per procedure and UTC hour."""
    run = StreamRun(spark, data_dir, out_dir, files_per_batch)
    new_calls = _deduplicate_stream(
        run.source("change_calls").select("call_id", "called_at", "proc", "db_user")
    )
    keys = ["hour_start", "proc"]
    total_calls = F.sum("calls").alias("calls")
    last_called_at = F.max("last_called_at").alias("last_called_at")

    def merge_caller_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "db_user").agg(total_calls, last_called_at)

    def aggregate_by_caller(df: DataFrame) -> DataFrame:
        exprs = {
            "hour_start": _truncate_to_utc_hour("called_at"),
            "calls": F.lit(1),
            "last_called_at": F.col("called_at"),
        }
        return merge_caller_totals(df.withColumns(exprs))

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            total_calls, F.count("db_user").alias("users"), last_called_at
        )

    # Store one row per caller, because a set of callers per hour could grow without bound.
    callers_table = run.table(
        "callers", aggregate_by_caller(new_calls).schema, merge_caller_totals
    )
    hourly_table = run.table(
        "hours",
        aggregate_by_hour(aggregate_by_caller(new_calls)).schema,
        upsert_by_key(keys),
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        updated_keys = (
            callers_table.write(batch_id, aggregate_by_caller(batch_df))
            .select(*keys)
            .distinct()
        )
        callers_in_range = callers_table.read().filter(
            _batch_range_filter(updated_keys, "hour_start")
        )
        hourly_table.write(
            batch_id,
            aggregate_by_hour(callers_in_range.join(updated_keys, keys, "semi")),
        )

    run.sink("activity", new_calls, "update", write_batch)
    run.catch_up()
    return hourly_table.read()


def stream_survey_motives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of distinct profiles and survey answers per motive."""
    run = StreamRun(spark, data_dir, out_dir, files_per_batch)
    # The codebooks allow fewer than 100,000 profiles, so every batch can emit them all in complete mode.
    profiles = (
        survey.decode_answers(run.source("survey_answers"))
        .groupBy(*survey.PROFILE_COLUMNS)
        .count()
    )

    def aggregate_by_motive(df: DataFrame) -> DataFrame:
        return df.groupBy("category", "motive").agg(
            F.count("*").alias("profiles"), F.sum("count").alias("answers")
        )

    table = run.table("motives", aggregate_by_motive(profiles).schema)
    run.sink(
        "profiles",
        profiles,
        "complete",
        lambda batch_id, df: table.write(batch_id, aggregate_by_motive(df)),
    )
    run.catch_up()
    return table.last_batch()
