"""Regex matching and normalization helpers for free text."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A citation marker such as [2].
CITATION_PATTERN = r"\[\d+\]"

# No code point beyond the Letterlike Symbols block decomposes into an ASCII letter.
_LATIN_CODE_POINTS = range(0x2150)


def build_regex(*patterns: str, ignore_case: bool = False) -> str:
    r"""Build a Java regex that matches any of `patterns`, using the dialect shared by all rules in this library.

    `\s` matches Unicode whitespace (including no-break space), `\d` matches 0-9, and `.` matches anything except
    a line feed.
    """
    alternation = "|".join(patterns).replace(r"\s", r"\p{IsWhite_Space}")
    return ("(?di)" if ignore_case else "(?d)") + alternation


def extract_first_match(
    text: Column, patterns: Iterable[str], ignore_case: bool = False
) -> Column:
    """Extract the leftmost match of any pattern, or null. At the same position, earlier patterns take precedence."""
    return F.regexp_substr(text, F.lit(build_regex(*patterns, ignore_case=ignore_case)))


def matches_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether the text contains a case-insensitive match of any pattern."""
    return text.rlike(build_regex(*patterns, ignore_case=True))


def strip_citations(text: Column) -> Column:
    """Remove citation markers and any whitespace that follows them."""
    return F.regexp_replace(text, build_regex(CITATION_PATTERN + r"\s*"), "")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, build_regex(r"\A\s++", r"(?<!\s)\s++\z"), "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def distinct_non_empty(texts: Column) -> Column:
    """Remove empty strings and duplicates from an array, preserving first-occurrence order."""
    return F.array_distinct(F.array_remove(texts, ""))


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in _LATIN_CODE_POINTS
    }
    return {
        char: nfd[0].lower()
        for char, nfd in decomposed.items()
        if re.match("[A-Za-z]", nfd)
    }


def fold_to_ascii(text: Column) -> Column:
    """Fold Latin letters to lowercase a-z, stripping both precomposed and combining accents."""
    fold_map = _build_ascii_fold_map()
    without_marks = F.regexp_replace(text, r"\p{M}+", "")
    return F.translate(without_marks, "".join(fold_map), "".join(fold_map.values()))


def comparison_key(text: Column) -> Column:
    """Normalize text to a-z and 0-9 so that comparisons ignore case, accents, whitespace and punctuation."""
    return F.regexp_replace(fold_to_ascii(text), "[^a-z0-9]+", "")
