"""Tests for column expressions, using hand-picked values."""

from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from vereda.functions import codes, numbers, text
from vereda.operators.frames import create_literal_df
from vereda.vocabulary import ATOMIC_RISKS, RISK_KEYWORDS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    """Return a helper that asserts an expression over column ``x`` maps each key of a dict to its value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def check_cases(expression, cases, input_type="string"):
        df = create_literal_df(spark, zip(cases), f"x {input_type}")
        assert dict(df.select("x", expression).collect()) == cases

    return check_cases


def test_trim_handles_unicode_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\t a b\r\n\N{IDEOGRAPHIC SPACE}\N{EM SPACE}"
    check(
        text.trim_whitespace("x"),
        {
            padded: "a b",
            " ": "",
            None: None,
            "à": "à",
            "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        },
    )


def test_title_case_capitalizes_after_any_non_letter(check):
    cases = {
        "guinea-bissau (rep. of)": "Guinea-Bissau (Rep. Of)",
        "VAL D'ÉBRO 2nd": "Val D'Ébro 2Nd",
        "": "",
        None: None,
    }
    check(text.title_case("x"), cases)


def test_classify_by_keywords_uses_first_matching_rule(check):
    cases = {
        "Work accident": "Physical",
        "DETAINED at work": "Legal",
        "Overwork": "Economic",
        "Fever": "none",
        None: "none",
    }
    check(text.classify_by_keywords("x", RISK_KEYWORDS, "none"), cases)


def test_find_terms_does_not_split_on_commas(check):
    cases = {
        "Violence,Drowning": ["Drowning", "Violence"],
        ATOMIC_RISKS[4]: [ATOMIC_RISKS[4]],
        "drowning": [],
        None: [],
    }
    check(text.find_terms("x", ATOMIC_RISKS), cases)


def test_truncates_display_labels(check):
    check(
        text.truncate_with_ellipsis("x", 3),
        {"abc": "abc", "abcd": "abc...", None: None},
    )
    check(text.truncate_first_segment("x", 4), {" ab / c": "ab", "abcdef": "abcd"})


def test_numeric_parsing_accepts_only_decimal_strings(check):
    invalid = [
        "..",
        "-",
        "12d",
        "1,200",
        "nan",
        "inf",
        "0x1p3",
        "",
        "1e15",
        "1e999",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    check(
        numbers.to_number("x"),
        {" 12.0\t": 12.0, "-.5": -0.5, "+5.": 5.0, "1E3": 1000.0}
        | dict.fromkeys(invalid),
    )
    check(
        numbers.to_whole("x"),
        {"-12.7": -12, "999999999999999": 10**15 - 1, "+7": 7, "1e2": 100}
        | dict.fromkeys(invalid),
    )
    check(
        numbers.to_grouped_number("x"),
        {"1 234,567": 1234567.0, "-1,2.5": -12.5, " , ": None},
    )
    check(numbers.to_rounded_integer("x"), {"2.5": 2, "3.5": 4, "-3.5": -4, "-0.2": 0})
    check(
        numbers.to_year("x"),
        {
            "2019.9": 2019,
            "9999.9": 9999,
            "10000": None,
            "-0.5": 0,
            "-1": None,
            "1e14": None,
        },
    )


def test_to_integer_array_matches_per_column_parsing(spark, check):
    values = [
        "7",
        "007",
        "1,200",
        "",
        " 1",
        "-2.9",
        "9" * 15,
        "9" * 16,
        "0" * 16,
        "x",
        None,
    ]
    df = create_literal_df(spark, product(values, values), "a string, b string")
    parsed = df.select(
        numbers.to_integer_array(["a", "b"]),
        numbers.to_whole("a"),
        numbers.to_whole("b"),
    ).collect()
    assert all(array == [a, b] for array, a, b in parsed)
    check(numbers.to_integer_array(["x", "x"]), {"12": [12, 12], "1,2": [None, None]})


def test_expands_two_digit_years(check):
    cases = {18: 2018, 24: 2024, 25: 1925, 98: 1998} | dict.fromkeys(
        [0, 99, 999, 2020, 2**31 - 1, None]
    )
    check(codes.expand_two_digit_year("x"), cases, "int")


def test_default_and_replacement_values(check):
    check(
        codes.in_range_or_default("x", 0, 120, 28),
        {0: 0, 120: 120, 121: 28, -1: 28, None: 28},
        "int",
    )
    check(
        codes.allowed_or_default("x", ["Male"], "Other"),
        {" Male": "Male", "male": "Other", None: "Other"},
    )
    check(codes.replace_values("x", {"a": "b"}), {"a": "b", "aa": "aa", None: None})


def test_quotients_are_rounded_exactly(spark):
    pairs = [
        *product(range(-12, 13), (-8, -3, 0, 1, 4, 20)),
        (5 * 10**16 + 1, 10**18),
        (15 * 10**16 - 1, 10**18),
    ]
    rounded = [
        numbers.rounded_quotient("a", "b", 1, use_half_up)
        for use_half_up in (False, True)
    ]
    for a, b, half_even, half_up in (
        create_literal_df(spark, pairs, "a bigint, b bigint")
        .select("a", "b", *rounded)
        .collect()
    ):
        if b == 0:
            assert half_even is None and half_up is None
            continue
        tenths = Fraction(10 * a, b)
        assert half_even == Decimal(round(tenths)) / 10
        assert (
            half_up == Decimal(int(tenths + Fraction(1 if tenths > 0 else -1, 2))) / 10
        )


def test_percent_change_is_null_for_growth_from_zero(spark):
    df = create_literal_df(
        spark, [(0, None), (0, 0), (5, 0), (10, 5)], "now bigint, before bigint"
    )
    assert [
        row[0] for row in df.select(numbers.percent_change("now", "before")).collect()
    ] == [0, 0, None, 100]


def test_truncation_and_rounding_use_full_precision(check):
    cases = {
        "0.99999999999999999": 0,
        "-0." + "9" * 60: 0,
        "999999999999999.99": 10**15 - 1,
        "1e-999999999": 0,
    }
    check(
        numbers.to_whole("x"),
        cases | {"1e999999999": None, "0e99": 0, "19.999999999999999999e-1": 1},
    )
    check(
        numbers.to_rounded_integer("x"),
        {"2.50000000000000001": 3, "2.5" + "0" * 40 + "1": 3, "3.4" + "9" * 40: 3},
    )
