"""Reading list literals such as `[{'id': 201, 'name': 'Drama'}]`, which are not JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import distinct_non_empty, empty_to_null

_QUOTED_NAME_PATTERN = r"""(?s)'name': (['"])(.*?)\1"""
_SINGLE_QUOTED_NAME_PATTERN = r"'name': '([^']*)'"
_ENTRY_PATTERN = r"""\{(?:'[^']*+'|"[^"]*+"|[^{}'"]++)*+\}"""
_ID_PATTERN = r"'id': (-?\d+)"


def extract_entry_names(literal: Column) -> Column:
    """Extract the distinct non-empty names in order. Each name ends at the next matching quote character."""
    return distinct_non_empty(
        F.regexp_extract_all(literal, F.lit(_QUOTED_NAME_PATTERN), 2)
    )


def extract_single_quoted_names(literal: Column) -> Column:
    """Like `extract_entry_names`, for vocabularies such as genres whose names are always single-quoted."""
    return distinct_non_empty(
        F.regexp_extract_all(literal, F.lit(_SINGLE_QUOTED_NAME_PATTERN), 1)
    )


def extract_first_single_quoted_name(literal: Column) -> Column:
    """Extract the first single-quoted name, or null if it is missing or empty."""
    return empty_to_null(F.regexp_extract(literal, _SINGLE_QUOTED_NAME_PATTERN, 1))


def parse_entries(literal: Column) -> Column:
    """Parse the literal into an array of structs with nullable `id` and `name` fields."""
    return F.transform(
        F.regexp_extract_all(literal, F.lit(_ENTRY_PATTERN), 0),
        lambda entry: F.struct(
            empty_to_null(F.regexp_extract(entry, _ID_PATTERN, 1))
            .try_cast("bigint")
            .alias("id"),
            empty_to_null(F.regexp_extract(entry, _QUOTED_NAME_PATTERN, 2)).alias(
                "name"
            ),
        ),
    )
