"""Numeric column expressions for parsing dirty strings and computing ratios safely.

None of these raise on invalid data, whether or not ANSI mode is enabled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vereda.functions.columns import ColumnOrName, as_column
from vereda.functions.text import WHITE_SPACE

# Spark's cast alone would also accept "nan", "inf", "12d" and hexadecimal floats.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
MAX_NUMBER_DIGITS = 15

# Wide enough to sum 64-bit values without overflow.
WIDE_INTEGER_TYPE = "decimal(38,0)"


def _parse_number(
    text: ColumnOrName,
    result_type: str,
    convert: Callable[[Column], Column],
    digits: int,
) -> Column:
    """Apply ``convert`` to the trimmed text if it is numeric. As a fast path, cast up to ``digits`` plain digits directly."""
    text = as_column(text)
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{digits}}}\z"), text.try_cast(result_type)
    ).when(
        trimmed.rlike(rf"\A{NUMBER_PATTERN}\z"), convert(trimmed).try_cast(result_type)
    )


def _to_bounded_double(number: Column) -> Column:
    value = number.try_cast("double")
    return F.when(F.abs(value) < 10**MAX_NUMBER_DIGITS, value)


def _exact(number: Column) -> Column:
    """A decimal that truncates and rounds as the number does. A double would make 1 of 0.99999999999999999."""
    # Collapse digits past the 21st decimal place into a sticky digit: rounding only depends on whether any is nonzero.
    shortened = F.regexp_replace(number, r"(?<=\.[0-9]{21})0*+[1-9][0-9]*+\z", "1")
    return F.when(F.abs(number.try_cast("double")) < 0.25, 0).otherwise(
        shortened.try_cast("decimal(38,22)")
    )


def _truncate_to_integer(number: Column) -> Column:
    return _exact(number).try_cast("bigint").try_cast(f"decimal({MAX_NUMBER_DIGITS},0)")


def to_number(text: ColumnOrName) -> Column:
    """Parse the text as a double. Return null if it is invalid or its magnitude is 10^15 or more."""
    return _parse_number(text, "double", _to_bounded_double, MAX_NUMBER_DIGITS)


def to_whole(text: ColumnOrName) -> Column:
    """Parse the text as an integer, truncating toward zero. Return null if it is invalid."""
    return _parse_number(text, "bigint", _truncate_to_integer, MAX_NUMBER_DIGITS)


def to_integer_array(col_names: Sequence[str]) -> Column:
    """Apply ``to_whole`` to multiple columns and return the results as an array.

    Repeating that expression per column would generate a method too large for the JVM to JIT-compile,
    which runs several times slower. Here a single regex match validates a whole row of plain digits.
    """
    raw_values = F.array(*col_names)
    is_digits_only = F.concat_ws(",", *col_names).rlike(
        rf"\A(?:[0-9]{{1,{MAX_NUMBER_DIGITS}}}(?:,|\z))*+\z"
    )
    return F.when(is_digits_only, raw_values.try_cast("array<bigint>")).otherwise(
        F.transform(raw_values, to_whole)
    )


def to_year(text: ColumnOrName) -> Column:
    """Parse the text as a year, truncating any fraction. Return null unless the result is between 0 and 9999."""
    return _parse_number(
        text,
        "int",
        lambda number: F.regexp_substr(
            _truncate_to_integer(number), F.lit(r"\A[0-9]{1,4}\z")
        ),
        4,
    )


def to_grouped_number(text: ColumnOrName) -> Column:
    """Parse a number that may use spaces or commas as thousands separators, such as ``1 234,567``."""
    return to_number(F.replace(F.replace(text, F.lit(" ")), F.lit(",")))


def to_rounded_integer(text: ColumnOrName) -> Column:
    """Parse the text as an integer using half-even rounding. Return null if it is invalid."""

    def round_half_even(number: Column) -> Column:
        return F.when(
            _truncate_to_integer(number).isNotNull(), F.bround(_exact(number))
        )

    return _parse_number(text, "bigint", round_half_even, MAX_NUMBER_DIGITS)


def abs_integer(value: ColumnOrName) -> Column:
    """Return the absolute value truncated to an integer, for use as a head count."""
    return F.abs(value).cast("bigint")


def percent(
    part: ColumnOrName, total: ColumnOrName, otherwise: float | None = None
) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or ``otherwise`` if the result is undefined."""
    percentage = F.try_divide(as_column(part) * 100.0, as_column(total).cast("double"))
    return percentage if otherwise is None else F.coalesce(percentage, F.lit(otherwise))


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change: 0 if ``previous`` is null or equals ``value``, and null for a change from 0."""
    value = as_column(value)
    previous = as_column(previous)
    return F.when(previous.isNull() | (value == previous), 0.0).otherwise(
        percent(value - previous, previous)
    )


def rounded_quotient(
    dividend: ColumnOrName,
    divisor: ColumnOrName,
    digits: int = 0,
    half_up: bool = False,
) -> Column:
    """Divide two integers and round to ``digits`` decimal places. Return null if the divisor is 0.

    Ties round to even, or away from zero with ``half_up``. Uses integer arithmetic because
    floating-point error can make a quotient at or near a tie round in the wrong direction.
    """
    scaled_dividend = as_column(dividend).cast(WIDE_INTEGER_TYPE) * 10**digits
    divisor = F.nullif(as_column(divisor).cast(WIDE_INTEGER_TYPE), F.lit(0))
    quotient = F.call_function("div", scaled_dividend, divisor)
    tie_break = 1 if half_up else F.abs(quotient % 2)
    rounds_away_from_zero = F.abs(scaled_dividend % divisor) * 2 + tie_break > F.abs(
        divisor
    )
    adjustment = (
        F.when(~rounds_away_from_zero, 0)
        .when((scaled_dividend < 0) == (divisor < 0), 1)
        .otherwise(-1)
    )
    return ((quotient + adjustment).cast("decimal(20,0)") / 10**digits).cast(
        f"decimal(20,{digits})"
    )


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, digits: int, half_up: bool = False
) -> Column:
    """Return the count ``part`` as an exactly rounded percentage of ``total``, or null if ``total`` is 0."""
    percentage = rounded_quotient(
        as_column(part).cast(WIDE_INTEGER_TYPE) * 100, total, digits, half_up
    )
    return percentage.cast(f"decimal({digits + 3},{digits})")


def log_scale(value: ColumnOrName) -> Column:
    """Return log(1 + value) for colour scales. Negative values are clamped to 0 and nulls are preserved."""
    value = as_column(value)
    return F.log1p(F.when(value < 0, 0).otherwise(value))
