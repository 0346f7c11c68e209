"""DuckDB SQL equivalents of the text and numeric column expressions.

Each package has a ``sql`` module with reference queries that compute its jobs' expected output from
the input tables. The tests compare the jobs against these queries, which share the snippets below.
"""

from collections.abc import Iterable, Mapping

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def quote_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(text: str) -> str:
    value = f"try_cast(regexp_extract({trim(text)}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)"
    return f"(CASE WHEN abs({value}) < 1e15 THEN {value} END)"


def grouped_number(text: str) -> str:
    return number(f"translate({text}, ' ,', '')")


def whole(text: str) -> str:
    return f"trunc({number(text)})::BIGINT"


def year(text: str) -> str:
    return f"(CASE WHEN {whole(text)} BETWEEN 0 AND 9999 THEN {whole(text)} END)::INT"


def decode(code: str, labels: Mapping[int, str], default: str) -> str:
    when_clauses = " ".join(
        f"WHEN {key} THEN '{label}'" for key, label in labels.items()
    )
    return f"(CASE {code} {when_clauses} ELSE '{default}' END)"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif({divisor}, 0)::HUGEINT"
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))::BIGINT"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties to even."""
    a = f"({dividend})::HUGEINT"
    b = f"nullif({divisor}, 0)::HUGEINT"
    tie_correction = f"((2 * abs({a})) % (4 * abs({b})) = abs({b}))::INT"
    return f"({divide_half_up(dividend, divisor)} - sign({a}) * sign({b}) * {tie_correction})::BIGINT"
