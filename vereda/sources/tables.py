"""Input tables, each stored as a ``<name>.parquet`` file or directory under a common root.

If ``source_files``, ``api_responses`` or ``change_calls`` is large, partition it by ``feed``,
``api`` or ``proc`` respectively: every scan filters on a single value and benefits from partition pruning.
"""

from pyspark.sql import DataFrame, SparkSession

from vereda.operators.frames import as_schema, create_literal_df
from vereda.sources.parquet import read_parquet
from vereda.storage import files

SCHEMAS = {
    "api_responses": """response_id bigint, fetch_id bigint, api string, request_key string, request_name string,
        page int, status int, body string, fetched_at timestamp""",
    "source_files": "file_id bigint, feed string, path string, landed_at timestamp, content binary",
    "migrant_stock": """line_id bigint, destination string, origin string, year string, total string, male string,
        female string""",
    "survey_answers": """answer_id bigint, p4_4 int, p4_5c int, p4_6 int, p4_7c int, p4_8 int, p4_9 int, p4_9c int,
        p4_10_2 int, cond_resid int, doc_mig int, ent int, tam_loc int, tpo_mig int, fac_hog int""",
    "incident_reports": """report_id bigint, incident_type string, incident_year string, reported_month string,
        origin_region string, incident_region string, origin_country string, dead string, missing string,
        dead_and_missing string, survivors string, females string, males string, children string, cause string,
        route string, geo_grouping string, received_at timestamp""",
    "countries": "country_id bigint, name string, iso_code string, region_id bigint",
    "catalog_entries": "entry_id bigint, kind string, name string, type string, year int, parent_id bigint",
    "migrants": """migrant_id bigint, age int, sex string, origin_country_id bigint, socioeconomic_level_id bigint,
        created_at timestamp""",
    "migrations": """migration_id bigint, migrant_id bigint, destination_country_id bigint, motive_id bigint,
        period_id bigint, migration_status string""",
    "migration_links": "link_id bigint, kind string, migration_id bigint, entry_id bigint",
    "global_statistics": """id bigint, year int, country_id bigint, total_migrants bigint,
        world_percentage decimal(5,2), source string""",
    "change_calls": """call_id bigint, called_at timestamp, db_user string, proc string, migrant_id bigint,
        migration_id bigint, country_id bigint, level_id bigint, motive_id bigint, period_id bigint, entry_id bigint,
        age int, sex string, migration_status string, name string, iso_code string""",
    "admin_calls": """call_id bigint, called_at timestamp, db_user string, proc string, country_id bigint,
        entry_id bigint, migration_id bigint, statistic_id bigint, name string, type string, year int,
        total_migrants bigint, world_percentage decimal(9,3), source string""",
    "statistic_feeds": "statistic_id bigint, feed string",
    "audit": """audit_id bigint, call_id bigint, affected_table string, affected_id bigint, action_type string,
        action_timestamp timestamp, db_user string""",
}


class Tables:
    """Reads input tables from a directory by name, always using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        schema = as_schema(SCHEMAS[name])
        # Restore the declared column order, since Spark moves partition columns to the end.
        return read_parquet(self.spark, self._path(name), schema).selectExpr(
            *schema.names
        )

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self._path(name))

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        return (
            self[name]
            if name in self
            else create_literal_df(self.spark, [], SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream, processing files in arrival order."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        path = self._path(name)
        return reader.parquet(
            path
            if files.is_folder(self.spark, path)
            else f"{self.folder}/{{{name}.parquet}}"
        )
