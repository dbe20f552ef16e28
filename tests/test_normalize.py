from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.operators import normalize
from tests.support import plain_rules

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply_operator(spark, values, operator, *args, sql_type="string", **kwargs) -> list:
    """Apply an operator to the `value` column and return the last output column in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {sql_type}"
    )
    return [
        row[-1]
        for row in sorted(
            operator(df, *args, **kwargs).collect(), key=lambda row: row[0]
        )
    ]


def assert_converts(spark, cases, operator, *args, **kwargs):
    assert (
        dict(zip(cases, apply_operator(spark, cases, operator, *args, **kwargs)))
        == cases
    )


def text_batch_strategy(*tokens):
    """Return a Hypothesis strategy for batches of unique strings made by randomly concatenating the given tokens."""
    return st.lists(
        st.lists(st.sampled_from(tokens), min_size=2, max_size=7).map("".join),
        min_size=150,
        unique=True,
    )


def test_normalize_money(spark):
    cases = {
        "$21.5 million": 21_500_000,
        "US$ 1.5 Billion": 1_500_000_000,
        "$3 millon": 3e6,
        "$3\xa0million": 3e6,
        "$12,345,678": 12_345_678,
        "$10–12 million": 12e6,
        "$5 million (re-release)": 5e6,
        "$1,234.56": 1234,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$5 million (1998–99)": None,
        "$4[1] million": None,
        "$1,234 million": None,
        "$500": None,
        "$5000000": None,
        "£3 million": None,
        None: None,
    }
    assert_converts(spark, cases, normalize.normalize_money, "value", "out")


def test_normalize_money_strips_citations(spark):
    assert_converts(
        spark,
        {"$4[1] million": 4e6},
        normalize.normalize_money,
        "value",
        "out",
        citations=True,
    )


def test_normalize_money_parses_amount_at_end_of_long_adversarial_input(spark):
    cases = {"$" * 200_000 + "2 million": 2e6, "$1 " * 50_000 + "\n$3–4 million": 4e6}
    assert_converts(spark, cases, normalize.normalize_money, "value", "out")


def test_normalize_dates(spark):
    cases = {
        **dict.fromkeys(
            ["July 18, 1990", "1990-07-18", "1990/07/18"], date(1990, 7, 18)
        ),
        **dict.fromkeys(["July 1990", "18 July 1990"], date(1990, 7, 1)),
        **dict.fromkeys(
            ["1990", "july 18, 1990", "July 4, 1990", "1990 (festival) May 18, 1991"],
            date(1990, 1, 1),
        ),
        **dict.fromkeys(["February 30, 1999", "0000", "TBA", None]),
    }
    assert_converts(spark, cases, normalize.normalize_dates, "value", "out")


def test_normalize_dates_with_all_days_parses_days_below_ten(spark):
    cases = dict.fromkeys(
        ["July 4, 1996", "July 04, 1996", "1996-07-04"], date(1996, 7, 4)
    )
    assert_converts(
        spark, cases, normalize.normalize_dates, "value", "out", all_days=True
    )


def test_normalize_durations(spark):
    cases = {
        **dict.fromkeys(["102 minutes", "102 min", "1 hour 42 minutes", "1h 42m"], 102),
        "2 hours": 120,
        "90–95 minutes": 95,
        "1 hour, 30 minutes": 60,
        "1.5 hours": 300,
        "102 Minutes": 0,
        "": 0,
        None: None,
    }
    assert_converts(spark, cases, normalize.normalize_durations, "value", "out")


@fast_settings
@given(
    text_batch_strategy(
        "$",
        "$1",
        "$23",
        ",456",
        ".789",
        ".",
        " ",
        "\xa0",
        " million",
        "Billon",
        "-",
        "–a",
        "[2]",
        "\n",
    )
)
def test_normalize_money_matches_reference(spark, texts):
    actual = apply_operator(
        spark, texts, normalize.normalize_money, "value", "out", citations=True
    )
    assert actual == [
        plain_rules.parse_money_value(text, is_budget=True) for text in texts
    ]


@fast_settings
@given(
    text_batch_strategy(
        "May ",
        "February\xa0",
        "1",
        "2",
        "30",
        ", ",
        "1999",
        "2000",
        "-02",
        "-13",
        "-29",
        "0",
        "\n",
    ),
    st.booleans(),
)
def test_normalize_dates_matches_reference(spark, texts, all_days):
    actual = apply_operator(
        spark, texts, normalize.normalize_dates, "value", "out", all_days
    )
    assert actual == [
        plain_rules.parse_date_with_format(text, all_days)[1] for text in texts
    ]


@fast_settings
@given(
    text_batch_strategy(
        "1", "42", "0", " ", "\xa0", "h", "hrs", "hour", "m", "M", ",", "."
    )
)
def test_normalize_durations_matches_reference(spark, texts):
    actual = apply_operator(spark, texts, normalize.normalize_durations, "value", "out")
    assert actual == [plain_rules.minutes(text) for text in texts]


@fast_settings
@given(st.lists(st.integers(1000, 10**15), min_size=30))
def test_normalize_money_round_trips_formatted_amounts(spark, amounts):
    texts = [f"about ${amount:,}" for amount in amounts]
    assert (
        apply_operator(spark, texts, normalize.normalize_money, "value", "out")
        == amounts
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_lenient_accepts_same_formats_regardless_of_ansi_mode(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    integers = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "1.0", "7\n", "٣", " ", None]),
    }
    decimals = {
        "3e-06": 3e-06,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(["1d", "NaN", "Infinity", "1e999", "0x1p3"]),
    }
    dates = {
        " 2000-02-29": date(2000, 2, 29),
        **dict.fromkeys(["2001-02-29", "2001-7-4", "2001", "0000-01-01"]),
    }
    for sql_type, cases in {
        "bigint": integers,
        "double": decimals,
        "date": dates,
    }.items():
        assert_converts(spark, cases, normalize.cast_lenient, {"value": sql_type})


def test_cast_lenient_falls_back_to_default(spark):
    assert_converts(
        spark,
        {"2": 2, "two": 0, None: 0},
        normalize.cast_lenient,
        {"value": "double"},
        default=0,
    )


def test_strict_casts_allow_missing_values_and_report_invalid_value(spark):
    assert_converts(
        spark,
        {"2001-02-03": date(2001, 2, 3), "": None, None: None},
        normalize.cast_dates,
        ["value"],
    )
    with pytest.raises(normalize.UnparseableValueError, match="2 row.*'abc' in value"):
        apply_operator(
            spark, ["1", "abc", "xyz"], normalize.cast_strict, {"value": "bigint"}
        )


def test_flag_to_boolean_requires_exact_match(spark):
    cases = {"True": True, "False": False, "true": False, None: False}
    assert_converts(spark, cases, normalize.flag_to_boolean, "value", "True")


def test_extract_id_returns_leftmost_match(spark):
    cases = {
        "/tt0123456/tt7654321": "tt0123456",
        "/tt12345678/": "tt1234567",
        "/nm0000001/": None,
        None: None,
    }
    assert_converts(spark, cases, normalize.extract_id, "value", r"tt\d{7}", "out")


def test_epoch_to_timestamp_is_time_zone_independent(spark):
    cases = {
        86_401: datetime(1970, 1, 2, 0, 0, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**63 - 1: None,
        None: None,
    }
    assert_converts(
        spark, cases, normalize.epoch_to_timestamp, "value", "out", sql_type="bigint"
    )
