"""Extract the full history of the incident feed from a few arbitrarily large files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.extract import files
from vereda.extract.raw import EXTRACTS
from vereda.operators.joins import lookup_join
from vereda.sources.deliveries import classify_file, split_into_blocks
from vereda.sources.landing import RANGE_BYTES, list_landing_folder
from vereda.storage.editions import publish
from vereda.storage.scratch import workspace


def extract_incident_history(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write the incidents from all files under a folder as CSV, along with a manifest of the files and their states.

    Returns the written rows, each with the detected ``encoding`` of its source file.
    """
    with workspace(spark) as scratch:
        blocks_df = scratch.stage(
            split_into_blocks(
                list_landing_folder(spark, folder, files.INCIDENTS.name, range_bytes)
            )
        )
        file_state = classify_file(files.INCIDENTS).alias("state")
        manifest_df = blocks_df.filter(F.col("first_record") == 0).select(
            "file_id", "path", "encoding", file_state
        )
        snapshot = publish(
            spark,
            out_dir,
            csv={
                "incidents": files.incidents(blocks_df),
                "incidents_files": manifest_df,
            },
        )
    encodings_df = snapshot.csv("incidents_files", "file_id bigint, encoding string")
    incidents_df = snapshot.csv("incidents", EXTRACTS["incidents"].schema)
    return lookup_join(incidents_df, encodings_df, "file_id").select(
        "file_id", "encoding", *incidents_df.columns[1:]
    )
