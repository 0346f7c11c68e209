"""Text column expressions for trimming, case normalization, keyword search and display labels."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vereda.functions.columns import ColumnOrName, as_column

# All characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: most values start and end with visible ASCII, and checking that is much cheaper than trimming.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a place name for comparison, preserving accents."""
    return F.lower(trim_whitespace(name))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a place code for comparison."""
    return F.upper(trim_whitespace(code))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters. Unlike ``initcap``, this also treats hyphens and brackets as word boundaries."""

    def capitalize_token(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize_token), "")


def mentions(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case. Null text yields false rather than null."""
    return F.coalesce(F.lower(text).contains(substring.lower()), F.lit(False))


def classify_by_keywords(
    text: ColumnOrName, keywords_by_label: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label with a keyword contained in the lowercased text, or ``default`` if none matches."""
    lower_text = F.lower(text)
    matches = [
        F.when(reduce(or_, map(lower_text.contains, keywords)), label)
        for label, keywords in keywords_by_label.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def find_terms(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Return the terms found in the text (case-sensitive). The text is not split because terms may contain commas."""
    text = as_column(text)
    return F.array_compact(
        F.array(*(F.when(text.contains(term), term) for term in terms))
    )


def truncate_with_ellipsis(text: ColumnOrName, width: int) -> Column:
    """Truncate the text to ``width`` characters for display, appending an ellipsis if it was longer."""
    text = as_column(text)
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))
    ).otherwise(text)


def truncate_first_segment(text: ColumnOrName, width: int) -> Column:
    """Return the trimmed text before the first slash, truncated to ``width`` characters for display."""
    return F.substring(trim_whitespace(F.substring_index(text, "/", 1)), 1, width)
