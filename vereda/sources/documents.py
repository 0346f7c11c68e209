"""Export tables as JSON Lines collections for import into a document store."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.concurrency import run_each_isolated
from vereda.operators.frames import run_and_count, create_literal_df, union_all
from vereda.storage.editions import Snapshot, new_edition

log = logging.getLogger(__name__)

# By default Spark omits null fields and truncates timestamps to milliseconds.
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Match the raw text, since parsing cannot distinguish null from missing. The lookbehind skips escaped quotes.
_NULL_FIELD_PATTERN = r'":null(?<!\\":null)'


def publish_collections(
    spark: SparkSession,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
    root: str | None,
) -> tuple[Snapshot, list[str]]:
    """Write one collection per non-empty table. Return the snapshot and the names of the failed tables.

    Failures are recorded in the snapshot so that ``Snapshot.last_good`` can find earlier versions. If there are
    failures and no table was written, nothing is published and a ``RuntimeError`` lists the failed tables.
    """
    with new_edition(spark, root) as snapshot:

        def export_table(name: str) -> None:
            df = read_table(name)
            if df.isEmpty():
                log.warning("%s is empty and gets no collection", name)
                return
            path = f"{snapshot.folder}/{name}"
            snapshot.written[name] = run_and_count(
                df,
                lambda output_df: output_df.write.options(**_JSON_WRITE_OPTIONS).json(
                    path
                ),
            )
            log.info(
                "%s: %d documents written to %s", name, snapshot.written[name], path
            )

        failed_tables = run_each_isolated(spark, table_names, export_table)
        if failed_tables and not snapshot.written:
            raise RuntimeError(
                f"no table could be copied; these failed: {', '.join(failed_tables)}"
            )
        snapshot.mark_failed(failed_tables)
    return snapshot, failed_tables


def measure_collections(snapshot: Snapshot, id_fields: Mapping[str, str]) -> DataFrame:
    """Read back each newly written collection and return its document count, ID range and null field count."""

    def read_collection(name: str) -> DataFrame:
        return snapshot.spark.read.text(f"{snapshot.folder}/{name}").select(
            F.lit(name).alias("collection"),
            F.get_json_object("value", f"$.{id_fields[name]}")
            .cast("bigint")
            .alias("id"),
            F.regexp_count("value", F.lit(_NULL_FIELD_PATTERN)).alias("nulls"),
        )

    empty_df = create_literal_df(
        snapshot.spark, [], "collection string, id bigint, nulls int"
    )
    return (
        union_all([empty_df, *map(read_collection, snapshot.written)])
        .groupBy("collection")
        .agg(
            F.count("*").alias("documents"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("nulls").alias("null_fields"),
        )
    )
