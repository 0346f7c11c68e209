"""Clean the migrant stock: the number of people from each origin living in each destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.numbers import to_grouped_number, to_year
from vereda.operators.frames import filter_without_pushdown
from vereda.vocabulary import FIRST_YEAR


def cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the year and the three count columns from strings to numbers. Invalid values become null."""
    counts = {
        column: to_grouped_number(column) for column in ("total", "male", "female")
    }
    return raw_df.withColumns({"year": to_year("year"), **counts})


def flaw() -> Column:
    """Return the reason a typed row is rejected, or null if it is valid."""
    is_incomplete = (
        F.col("destination").isNull() | F.col("year").isNull() | F.col("total").isNull()
    )
    return F.when(is_incomplete, "incomplete").when(
        F.col("year") < FIRST_YEAR, "out_of_range"
    )


def kept(typed_df: DataFrame) -> DataFrame:
    """Return the complete rows in the study period. Duplicates and restatements are retained."""
    return filter_without_pushdown(typed_df, flaw().isNull())
