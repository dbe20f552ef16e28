"""Parsers for monetary amounts, dates and durations in free text.

Parsing has two steps: extract the token from the text, then convert the token to a value. Store the token in
its own column, as `operators.normalize` does, so that long text is scanned only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.casts import read_date
from reelwright.functions.text import extract_first_match, build_regex, strip_citations

# Dollar amounts: "$1.5 million", "$1,500,000", and the part of a range before its upper bound.
SCALED_MONEY_PATTERN = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED_MONEY_PATTERN = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONEY_FORMS = (SCALED_MONEY_PATTERN, GROUPED_MONEY_PATTERN)
MONEY_RANGE_PATTERN = r"\$.*[-—–](?![a-z])"

# Durations: "1 hour 42", "1h 42m" and "102 minutes".
HOURS_AND_MINUTES_PATTERN = r"\d+\s*ho?u?r?s?\s*\d*"
MINUTES_PATTERN = r"\d+\s*m"

# Full month names, as they appear in dates.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def collapse_ranges(text: Column) -> Column:
    """Reduce a range such as "$10–12 million" to its last bound."""
    # If a line has a range, the match starts at its first dollar sign, so later ones need not be tried.
    return F.regexp_replace(
        text, build_regex(rf"(?m)^([^$\n]*+){MONEY_RANGE_PATTERN}"), r"$1\$"
    )


def clean_money_text(text: Column, citations: bool = False) -> Column:
    """Collapse dollar ranges and, if `citations` is set, strip citation markers."""
    return (
        strip_citations(collapse_ranges(text)) if citations else collapse_ranges(text)
    )


def money_token(text: Column, citations: bool = False) -> Column:
    """Extract the first dollar amount from the cleaned text, or null if there is none."""
    return extract_first_match(
        clean_money_text(text, citations), MONEY_FORMS, ignore_case=True
    )


def money_value(token: Column) -> Column:
    """Convert a money token to dollars. A period is always a decimal point, so a token with two returns null."""
    multiplier = (
        F.when(token.rlike("[mM]"), 1e6).when(token.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return F.regexp_replace(token, "[^0-9.]+", "").try_cast("double") * multiplier


def date_token(text: Column, all_days: bool = False) -> Column:
    """Extract the first date formatted as "July 18, 1990", "1990-07-18", "July 1990" or "1990".

    Unless `all_days` is set, the first two formats match only days from the 10th onward; for earlier days
    only the year is extracted.
    """
    month_pattern = f"(?:{'|'.join(MONTHS)})"
    long_day_pattern, iso_day_pattern = (
        (r"[0-3]?\d", r"[0-3]\d") if all_days else (r"[123]\d", r"[123]\d")
    )
    patterns = (
        rf"{month_pattern}\s{long_day_pattern},\s\d{{4}}",
        rf"\d{{4}}.[01]\d.{iso_day_pattern}",
        rf"{month_pattern}\s\d{{4}}",
        r"\d{4}",
    )
    return extract_first_match(text, patterns)


def date_form(token: Column) -> Column:
    """Return the 1-based index of the token's format among the four listed in `date_token`."""
    return (
        F.when(token.rlike("^[A-Z]"), F.when(token.contains(","), 1).otherwise(3))
        .when(F.length(token) > 4, 2)
        .when(token.isNotNull(), 4)
    )


def date_value(token: Column) -> Column:
    """Convert a date token to a date, defaulting a missing month or day to 1. Invalid dates return null."""
    month = F.array_position(
        F.split(F.lit(" ".join(MONTHS)), " "), F.regexp_extract(token, r"^\w+", 0)
    )
    day = F.coalesce(F.regexp_substr(token, F.lit(r"\d+(?=,)")), F.lit("1"))
    iso_from_long = F.concat_ws(
        "-", F.right(token, F.lit(4)), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    iso_from_numeric = F.regexp_replace(
        F.rpad(token, 10, "-01"), build_regex(r"(\d{4}).(\d\d).(\d\d)"), "$1-$2-$3"
    )
    return read_date(
        F.when(token.rlike("^[A-Z]"), iso_from_long).otherwise(iso_from_numeric)
    )


def duration_token(text: Column) -> Column:
    """Extract the first duration, or an empty string if there is none."""
    # The lookbehind does not affect results; it avoids retrying the match at every digit of a long number.
    return F.regexp_extract(
        text,
        build_regex(rf"(?<!\d)(?:{HOURS_AND_MINUTES_PATTERN}|{MINUTES_PATTERN})"),
        0,
    )


def duration_value(token: Column) -> Column:
    """Convert a duration token to minutes. An empty token returns 0."""
    leading, trailing = (
        F.concat(F.lit("0"), F.regexp_extract(token, pattern, 1)).cast("double")
        for pattern in (r"^(\d+)", r"\D(\d+)")
    )
    return F.when(token.contains("h"), leading * 60 + trailing).otherwise(leading)
