"""Lossless reading and writing of tables as UTF-8 CSV with a header.

Null is written as an empty field and the empty string as ``""``. Whitespace, commas, quotes and both
LF and CRLF line breaks are preserved. Third-party files are read by the ``deliveries`` module instead.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vereda.functions.text import WHITE_SPACE
from vereda.operators.frames import as_schema, run_and_count, create_literal_df
from vereda.storage import files

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000

# Spark reads "" as null unless nullValue is overridden. Use a sentinel that never occurs in the data.
_NULL_SENTINEL = uuid.uuid4().hex


def write_csv(df: DataFrame, path: str) -> int:
    """Write CSV files to a new directory and return the row count. An empty DataFrame writes only a header."""
    options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    return run_and_count(
        df,
        lambda output_df: output_df.write.options(**_CSV_OPTIONS, **options).csv(path),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read the columns in ``schema``, matching them by trimmed header name rather than by position.

    A missing or empty table returns an empty DataFrame. Missing columns and values that cannot be cast are null.
    Raises ``ValueError`` if the header is missing any of the ``required`` columns.
    """
    schema = as_schema(schema)
    if all(name.startswith(("_", ".")) for name in files.children(spark, path)):
        return create_literal_df(spark, [], schema)
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    ).csv(path)
    headers = [header.strip(WHITE_SPACE) for header in raw_df.columns]
    if headers and (
        missing_columns := [name for name in required if name not in headers]
    ):
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")

    def cast_field(field: StructField) -> Column:
        value = (
            F.col(f"field_{headers.index(field.name)}")
            if field.name in headers
            else F.lit(None)
        )
        return value.try_cast(field.dataType).alias(field.name)

    return raw_df.toDF(*(f"field_{index}" for index in range(len(headers)))).select(
        *map(cast_field, schema)
    )
