"""Pure-Python, row-by-row reference implementation of the cleaning rules, independent of the library."""

import calendar
import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import date
from functools import cache

from tests.support.names import METADATA_COLUMNS, FIELD_SYNONYMS

SCALED_MONEY_PATTERN = r"\$\s*([0-9]+\.?[0-9]*)\s*([mb])illi?on"
GROUPED_MONEY_PATTERN = r"\$\s*([0-9]{1,3}(?:[,.][0-9]{3})+)(?!\s[mb]illion)"
MONTH_NAMES = list(calendar.month_name)


def grouped(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return dict(groups)


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(text, expected_type):
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def json_type(value) -> str:
    type_names = {
        str: "text",
        list: "list",
        dict: "object",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def text(value):
    return value if isinstance(value, str) else None


def texts(value):
    if isinstance(value, list):
        return [element for element in value if isinstance(element, str)]
    return [value] if isinstance(value, str) else None


def joined(value):
    return None if texts(value) is None else " ".join(texts(value))


def resolve_synonym(fields: dict, name: str):
    return next((fields[key] for key in FIELD_SYNONYMS[name] if key in fields), None)


def clean_money_text(raw: str, is_budget: bool) -> str:
    without_range = re.sub(r"\$.*[-—–](?![a-z])", "$", raw)
    return re.sub(r"\[[0-9]+\]\s*", "", without_range) if is_budget else without_range


def parse_money_value(value, is_budget=False):
    match = re.search(
        f"{SCALED_MONEY_PATTERN}|{GROUPED_MONEY_PATTERN}",
        clean_money_text(joined(value) or "", is_budget),
        re.IGNORECASE,
    )
    if not match or (match[3] or "").count(".") > 1:
        return None
    return (
        float(match[1]) * {"m": 1e6, "b": 1e9}[match[2].lower()]
        if match[1]
        else float(match[3].replace(",", ""))
    )


def parse_date_with_format(value, all_days=False):
    month = f"(?P<month>{'|'.join(MONTH_NAMES[1:])})"
    year = "(?P<year>[0-9]{4})"
    patterns = [
        rf"{month}\s(?P<day>{'[0-3]?' if all_days else '[123]'}[0-9]),\s{year}",
        rf"{year}.(?P<month>[01][0-9]).(?P<day>{'[0-3]' if all_days else '[123]'}[0-9])",
        rf"{month}\s{year}",
        year,
    ]
    matches = [
        (match.start(), i, match)
        for i, pattern in enumerate(patterns, 1)
        if (match := re.search(pattern, joined(value) or ""))
    ]
    if not matches:
        return None, None
    _, format_no, match = min(matches)
    parts = {"month": "1", "day": "1", **match.groupdict()}
    month_no = (
        int(parts["month"])
        if parts["month"].isdigit()
        else MONTH_NAMES.index(parts["month"])
    )
    try:
        return format_no, date(int(parts["year"]), month_no, int(parts["day"]))
    except ValueError:
        return format_no, None


def minutes(value):
    if joined(value) is None:
        return None
    match = re.search(r"([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m", joined(value))
    hours, extra_minutes, minutes_only = (
        (float(part or 0) for part in match.groups()) if match else (0.0, 0.0, 0.0)
    )
    return 60 * hours + extra_minutes + minutes_only


def get_quantity_values(fields: dict) -> dict:
    return {
        "box_office": fields.get("Box office"),
        "budget": fields.get("Budget"),
        "release_date": resolve_synonym(fields, "release_text"),
        "running_time": resolve_synonym(fields, "running_text"),
    }


def parse_page(position, fields, raw_json=None) -> dict:
    """Return all columns that the cleaning rules derive from one infobox record."""
    is_object, fields = fields is not None, fields or {}
    link = text(fields.get("imdb_link"))
    values = get_quantity_values(fields)
    id_match = re.search("tt[0-9]{7}", link or "")
    has_credits = "imdb_link" in fields and bool(
        {"Director", "Directed by"} & set(fields)
    )
    list_fields = {
        "starring": "Starring",
        "cinematography": "Cinematography",
        "based_on": "Based on",
        "languages": "Language",
    }
    return {
        "rec_pos": position,
        "rec_json": raw_json,
        "fields": fields,
        "is_object": is_object,
        "has_credits": has_credits,
        "is_film": has_credits and "No. of episodes" not in fields,
        "imdb_link": link,
        "imdb_id": id_match and id_match[0],
        "url": text(fields.get("url")),
        "title": text(fields.get("title")),
        **{name: texts(resolve_synonym(fields, name)) for name in FIELD_SYNONYMS},
        **{name: texts(fields.get(key)) for name, key in list_fields.items()},
        "box_office": parse_money_value(values["box_office"]),
        "budget": parse_money_value(values["budget"], is_budget=True),
        "date_form": parse_date_with_format(values["release_date"])[0],
        "release_date": parse_date_with_format(values["release_date"])[1],
        "release_date_all_days": parse_date_with_format(
            values["release_date"], all_days=True
        )[1],
        "running_time": minutes(values["running_time"]),
    }


def integer(raw):
    is_valid = (
        re.fullmatch(" *[+-]?[0-9]+ *", raw or "") and -(2**63) <= int(raw) < 2**63
    )
    return int(raw) if is_valid else None


def decimal(raw):
    is_valid = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", raw or ""
    )
    return float(raw) if is_valid and math.isfinite(float(raw)) else None


def iso_date(raw):
    try:
        return (
            date.fromisoformat(raw.strip())
            if re.fullmatch(" *[0-9]{4}(-[0-9]{2}){2} *", raw or "")
            else None
        )
    except ValueError:
        return None


COLUMN_PARSERS = {
    **dict.fromkeys(["id", "budget", "vote_count"], integer),
    **dict.fromkeys(["popularity", "runtime", "revenue", "vote_average"], decimal),
    "release_date": iso_date,
}


def find_unparsable_columns(row: dict) -> list[str]:
    return [
        name
        for name, parser in COLUMN_PARSERS.items()
        if row[name] and parser(row[name]) is None
    ]


def typed(row: dict) -> dict:
    return {
        **row,
        **{
            name: COLUMN_PARSERS.get(name, lambda raw: raw or None)(row[name])
            for name in METADATA_COLUMNS
        },
    }


def deduplicate_by_key(rows, key) -> list[dict]:
    return [group[0] for group in grouped(rows, key).values()]


def read_in_delivery_order(data, table) -> list[dict]:
    return sorted(
        data.rows(table), key=lambda file: (file["delivered_at"], file["file_id"])
    )


@cache
def all_pages(data) -> list[dict]:
    rows = sorted(data.rows("infoboxes"), key=lambda row: row["rec_pos"])
    return [
        parse_page(row["rec_pos"], parse_json(row["rec_json"], dict), row["rec_json"])
        for row in rows
    ]


def get_film_records(data) -> list[dict]:
    return [page for page in all_pages(data) if page["is_film"]]


def first_records(data) -> list[dict]:
    return deduplicate_by_key(get_film_records(data), "imdb_id")


@cache
def delivered_pages(data) -> list[dict]:
    return [
        {**parse_page(None, element), **file, "record_no": record_no}
        for file in read_in_delivery_order(data, "infobox_files")
        for record_no, element in enumerate(parse_json(file["body"], list) or [])
        if isinstance(element, dict)
    ]


def get_all_metadata(data) -> list[dict]:
    return sorted(data.rows("film_metadata"), key=lambda row: row["row_pos"])


def get_non_adult_metadata(data) -> list[dict]:
    return [row for row in get_all_metadata(data) if row["adult"] == "False"]


def get_distinct_films(data) -> list[dict]:
    rows = [
        {**row, "movie_id": integer(row["id"])} for row in get_non_adult_metadata(data)
    ]
    return deduplicate_by_key(
        [row for row in rows if row["movie_id"] is not None], "movie_id"
    )


@cache
def delivered_metadata(data) -> list[dict]:
    records = []
    for file in read_in_delivery_order(data, "metadata_files"):
        csv_rows = filter(
            None, csv.reader(io.StringIO(file["body"].partition("\n")[2], newline=""))
        )
        for record_no, fields in enumerate(csv_rows):
            values = {
                name: field or None
                for name, field in zip(METADATA_COLUMNS, fields + [""] * 21)
            }
            records.append({**file, "record_no": record_no, **values})
    return records


def join_pages_to_metadata(pages, metadata) -> list[dict]:
    """Inner-join typed metadata to pages on IMDb ID, returning catalog columns and both sides of overlapping ones."""
    pages_by_id = {page["imdb_id"]: page for page in pages if page["imdb_id"]}
    joined_rows = []
    for row in metadata:
        if page := pages_by_id.get(row["imdb_id"]):
            merged = {
                **page,
                **row,
                "kaggle_id": row["id"],
                "wikipedia_url": page["url"],
                "page": page,
                "row": row,
            }
            for name in ("title", "budget", "release_date"):
                merged[f"{name}_wiki"], merged[f"{name}_kaggle"] = page[name], row[name]
            for name, fallback_column in MEASURE_TO_INFOBOX_COLUMN.items():
                merged[name] = (
                    page[fallback_column]
                    if row[name] == 0
                    else None if row[name] is None else float(row[name])
                )
            joined_rows.append(merged)
    return joined_rows


MEASURE_TO_INFOBOX_COLUMN = {
    "runtime": "running_time",
    "budget": "budget",
    "revenue": "box_office",
}


@cache
def pairs(data) -> list[dict]:
    return join_pages_to_metadata(
        first_records(data), map(typed, get_non_adult_metadata(data))
    )


def get_film_versions(data) -> dict[int, list[dict]]:
    """Return each film's valid metadata versions, oldest first, keyed by film ID."""

    def parse_valid_rows(rows):
        rows_with_valid_flag = (
            row for row in rows if row["adult"] in ("True", "False")
        )
        return [
            typed(row)
            for row in rows_with_valid_flag
            if row["id"] and row["title"] and not find_unparsable_columns(row)
        ]

    initial_rows = [
        {**row, "file_id": None, "delivered_at": None}
        for row in deduplicate_by_key(
            parse_valid_rows(get_non_adult_metadata(data)), "id"
        )
    ]
    return grouped(initial_rows + parse_valid_rows(delivered_metadata(data)), "id")
