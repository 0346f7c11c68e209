"""Column expressions for coded and enumerated values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vereda.functions.columns import ColumnOrName, as_column
from vereda.functions.text import trim_whitespace


def decode(code: ColumnOrName, labels: Mapping, default: object = None) -> Column:
    """Map a code to its label, using ``default`` (a literal or a column) for null or unmapped codes."""
    if not labels:
        return F.lit(default)
    label_map = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.coalesce(F.try_element_at(label_map, as_column(code)), F.lit(default))


def replace_values(value: ColumnOrName, replacements: Mapping) -> Column:
    """Replace values that exactly match a key of ``replacements``, leaving all others unchanged."""
    return decode(value, replacements, as_column(value))


def allowed_or_default(
    text: ColumnOrName, allowed: Sequence[str], default: str
) -> Column:
    """Return the trimmed text if it is in ``allowed``, otherwise ``default``."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.isin(*allowed), trimmed).otherwise(default)


def in_range_or_default(
    value: ColumnOrName, low: int, high: int, default: int | None = None
) -> Column:
    """Return the value if it is between ``low`` and ``high`` inclusive, otherwise ``default``."""
    value = as_column(value)
    return F.when(value.between(low, high), value).otherwise(default)


def list_order_key(value: ColumnOrName, ordered_values: Sequence[str]) -> Column:
    """Return a sort key that follows ``ordered_values`` and puts unlisted values last."""
    return decode(
        value,
        {item: index for index, item in enumerate(ordered_values)},
        len(ordered_values),
    )


def expand_two_digit_year(code: ColumnOrName) -> Column:
    """Expand a two-digit survey year to 20xx up to 24 and 19xx above that. Codes of 0 or at least 99 become null."""
    code = as_column(code)
    return F.when(
        (code != 0) & (code < 99), code + F.when(code <= 24, 2000).otherwise(1900)
    )
