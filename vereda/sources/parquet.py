"""Read and write Parquet, the storage format for warehouse tables and intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vereda.operators.frames import run_and_count


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read with an explicit schema to skip schema inference from the file footers."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write a new table and return its row count."""
    return run_and_count(
        df, lambda output_df: output_df.write.parquet(path, partitionBy=partition_by)
    )
