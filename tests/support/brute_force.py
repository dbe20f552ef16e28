"""Brute-force reference implementations of the jobs.

`EXPECTED` maps each job name to a function that computes the job's expected rows from a `Dataset`.
"""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import numpy as np

from tests.support import plain_rules as plain
from tests.support.names import (
    ALTERNATE_TITLE_KEYS,
    CATALOG_COLUMNS,
    LIST_LITERAL_COLUMNS,
    METADATA_COLUMNS,
    FIELD_SYNONYMS,
)
from tests.support.plain_rules import (
    all_pages,
    get_film_records,
    first_records,
    grouped,
    joined,
    json_type,
    pairs,
    texts,
)

EXPECTED = {
    "build_catalog": pairs,
    "clean_infoboxes": first_records,
    "harmonize_fields": all_pages,
    "parse_money": all_pages,
    "parse_release_dates": all_pages,
    "scan_metadata_files": plain.delivered_metadata,
}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def _is_false_match(pair):
    wiki_date = pair["release_date_wiki"]
    kaggle_date = pair["release_date_kaggle"]
    return bool(
        wiki_date
        and kaggle_date
        and wiki_date > date(1996, 1, 1)
        and kaggle_date < date(1965, 1, 1)
    )


def _get_scraped_ids(data):
    return {page["imdb_id"] for page in get_film_records(data)} - {None}


def _clean_credit_names(names):
    return list(
        dict.fromkeys(
            filter(
                None, (re.sub(r"\[[0-9]+\]", "", name).strip() for name in names or [])
            )
        )
    )


def _round_or_zero(value):
    return math.copysign(math.floor(abs(value or 0) + 0.5), value or 0)


@expected
def full_refresh(data):
    rating_counts = Counter(
        row["movie_id"] for row in data.rows("ratings") if row["movie_id"] is not None
    )
    return [
        {**pair, "n_ratings": rating_counts[pair["kaggle_id"]]} for pair in pairs(data)
    ]


@expected
def database_load(data):
    return full_refresh(data)


@expected
def first_load(data):
    return [pair for pair in full_refresh(data) if not _is_false_match(pair)]


@expected
def catalog_with_ratings(data):
    ratings = (
        row
        for row in data.rows("ratings")
        if None not in (row["user_id"], row["movie_id"])
    )
    counts = Counter((row["movie_id"], row["rating"]) for row in ratings)
    rating_columns = {
        f"rating_{half_stars // 2}_{half_stars % 2 * 5}": half_stars / 2
        for half_stars in range(1, 11)
    }
    for pair in pairs(data):
        yield {
            **pair,
            **{
                name: counts[pair["kaggle_id"], rating]
                for name, rating in rating_columns.items()
            },
        }


@expected
def select_film_records(data):
    groups = grouped(get_film_records(data), "imdb_id").values()
    return [
        {**group[0], "n_records": len(group), "last_rec_pos": group[-1]["rec_pos"]}
        for group in groups
    ]


@expected
def stream_first_film_records(data):
    return [page for page in select_film_records(data) if page["imdb_id"]]


@expected
def alternate_titles(data):
    fields = (
        (page, *entry)
        for page in get_film_records(data)
        for entry in page["fields"].items()
    )
    return [
        (page["rec_pos"], key, texts(value))
        for page, key, value in fields
        if key in ALTERNATE_TITLE_KEYS
    ]


@expected
def parse_running_times(data):
    return [
        {**page, "running_text": joined(page["running_text"])}
        for page in all_pages(data)
    ]


def _harmonize_page(page):
    canonical_names = {
        key: name for name, keys in FIELD_SYNONYMS.items() for key in keys
    }
    fields = {
        key: value
        for key, value in page["fields"].items()
        if key not in (*canonical_names, *ALTERNATE_TITLE_KEYS)
    }
    for key in page["fields"].keys() & canonical_names:
        fields[FIELD_SYNONYMS[canonical_names[key]][-1]] = plain.resolve_synonym(
            page["fields"], canonical_names[key]
        )
    if titles := {
        key: value
        for key, value in page["fields"].items()
        if key in ALTERNATE_TITLE_KEYS
    }:
        fields["alt_titles"] = titles
    return {**fields, "imdb_id": page["imdb_id"]}


@expected
def prune_sparse_fields(data):
    non_null_counts = Counter()
    n_rows = len(first_records(data))
    for page in first_records(data):
        for key, value in _harmonize_page(page).items():
            non_null_counts[key] += value is not None
    return [
        (key, n_rows, n_rows - n, 10 * (n_rows - n) < 9 * n_rows)
        for key, n in non_null_counts.items()
    ]


@expected
def join_sources(data):
    return [
        {**pair, "runtime": pair["row"]["runtime"], "revenue": pair["row"]["revenue"]}
        for pair in pairs(data)
    ]


@expected
def reconcile_measures(data):
    for pair in pairs(data):
        for name, infobox_column in plain.MEASURE_TO_INFOBOX_COLUMN.items():
            metadata_value = (
                None if pair["row"][name] is None else float(pair["row"][name])
            )
            source = (
                "none"
                if pair[name] is None
                else "infobox" if metadata_value == 0 else "metadata"
            )
            yield pair["row_pos"], pair["imdb_id"], name, metadata_value, pair["page"][
                infobox_column
            ], pair[name], source


@expected
def scan_infobox_files(data):
    fields = (
        (page, *entry)
        for page in plain.delivered_pages(data)
        for entry in page["fields"].items()
    )
    return [
        (page["file_id"], page["record_no"], key, json_type(value), texts(value))
        for page, key, value in fields
    ]


@expected
def validate_metadata_files(data):
    for row in plain.delivered_metadata(data):
        for name in {"False": plain.find_unparsable_columns(row), "True": []}.get(
            row["adult"], ["adult"]
        ):
            yield row["file_id"], row["record_no"], name, row[name]


@expected
def upsert_metadata(data):
    return [
        history[-1]
        for history in plain.get_film_versions(data).values()
        if history[-1]["adult"] == "False"
    ]


@expected
def refresh_catalog_incrementally(data):
    records = get_film_records(data) + [
        page for page in plain.delivered_pages(data) if page["is_film"]
    ]
    return plain.join_pages_to_metadata(
        plain.deduplicate_by_key(records, "imdb_id"), upsert_metadata(data)
    )


@expected
def metadata_history(data):
    for film_id, history in plain.get_film_versions(data).items():
        changes = []
        for row in history:
            state = (
                row["adult"] == "True",
                row["title"],
                row["budget"],
                row["revenue"],
                row["runtime"],
            )
            if not changes or state != changes[-1][0]:
                changes.append((state, row["delivered_at"]))
        for version, ((state, valid_from), (_, valid_to)) in enumerate(
            pairwise([*changes, (None, None)]), 1
        ):
            yield film_id, version, *state, valid_from, valid_to


@expected
def stage_row_counts(data):
    stages = {
        "infobox_raw": all_pages(data),
        "with_director_and_link": [
            page for page in all_pages(data) if page["has_credits"]
        ],
        "without_episodes": get_film_records(data),
        "deduplicated": first_records(data),
        "metadata_raw": plain.get_all_metadata(data),
        "metadata_kept": plain.get_non_adult_metadata(data),
        "joined": pairs(data),
        "ratings_raw": data.rows("ratings"),
    }
    return [(stage, len(rows)) for stage, rows in stages.items()]


def _pages_by_field_type(pages):
    groups = defaultdict(list)
    for page in pages:
        for key, value in page["fields"].items():
            groups[key, json_type(value)].append(page)
    return groups


@expected
def infobox_schema_profile(data):
    profile = _pages_by_field_type(all_pages(data)).items()
    return [
        (*key, len(pages), sum(page["is_film"] for page in pages), pages[0]["rec_pos"])
        for key, pages in profile
    ]


@expected
def infobox_drift(data):
    sources = [
        page for page in all_pages(data) if page["is_object"]
    ], plain.delivered_pages(data)
    baseline, delivered = map(_pages_by_field_type, sources)
    for key in {*baseline, *delivered}:
        counts = len(baseline[key]), len(delivered[key])
        fractions = (
            count / len(pages) if pages else None
            for count, pages in zip(counts, sources)
        )
        yield *key, *counts, *fractions, (
            "both" if all(counts) else "gone" if counts[0] else "new"
        )


@expected
def language_list_counts(data):
    groups = grouped(pairs(data), lambda pair: repr(pair["languages"]))
    return [(group[0]["languages"], len(group)) for group in groups.values()]


@expected
def constant_columns(data):
    scraped_ids = _get_scraped_ids(data)
    for name in METADATA_COLUMNS:
        values = {
            row[name]
            for row in plain.get_non_adult_metadata(data)
            if row["imdb_id"] in scraped_ids
        }
        yield (name, True, *values) if len(values) == 1 else (name, False, None)


def _hashable(value):
    if isinstance(value, dict):
        return frozenset((key, _hashable(member)) for key, member in value.items())
    return json_type(value), (
        tuple(map(_hashable, value)) if isinstance(value, list) else value
    )


@expected
def merged_constant_columns(data):
    consumed_fields = {
        "imdb_id",
        "imdb_link",
        "url",
        "title",
        "Language",
        "Starring",
        "Cinematography",
        "Based on",
    }
    consumed_fields |= {
        "Box office",
        *(keys[-1] for keys in FIELD_SYNONYMS.values()),
    } - {"Release date"}
    columns = {("metadata", "video"): [pair["video"] == "True" for pair in pairs(data)]}
    for name in CATALOG_COLUMNS:
        values = [pair[name] for pair in pairs(data)]
        columns["catalog", name] = (
            [value and round(value, 3) for value in values]
            if name in plain.MEASURE_TO_INFOBOX_COLUMN
            else values
        )
    for name, _, _, is_retained in prune_sparse_fields(data):
        if is_retained and name not in consumed_fields:
            columns["infobox", name] = [
                _harmonize_page(pair["page"]).get(name) for pair in pairs(data)
            ]
    distinct_counts = {
        column: len(set(map(_hashable, values))) for column, values in columns.items()
    }
    return [(*column, count, count == 1) for column, count in distinct_counts.items()]


def _get_quantity_texts(data, field):
    page_texts = (
        (page, joined(plain.get_quantity_values(page["fields"])[field]))
        for page in first_records(data)
    )
    return [(page["rec_pos"], raw) for page, raw in page_texts if raw is not None]


@expected
def pattern_coverage(data):
    money_patterns = {
        "scaled_strict": r"\$[0-9]+\.?[0-9]*\s*[mb]illion",
        "grouped_strict": r"\$[0-9]{1,3}(,[0-9]{3})+",
        "scaled": plain.SCALED_MONEY_PATTERN,
        "grouped": plain.GROUPED_MONEY_PATTERN,
    }
    duration_patterns = {
        "minutes_only": r"^[0-9]*\s*minutes\Z",
        "minutes_start": r"^[0-9]*\s*m",
    }
    for field, patterns in {
        "box_office": money_patterns,
        "budget": money_patterns,
        "running_time": duration_patterns,
    }.items():
        values = _get_quantity_texts(data, field)
        for name, pattern in patterns.items():
            yield field, name, len(values), sum(
                bool(re.search(pattern, raw, re.IGNORECASE)) for _, raw in values
            )


@expected
def unmatched_values(data):
    for field in ("box_office", "budget", "running_time"):
        for rec_pos, raw in _get_quantity_texts(data, field):
            cleaned = (
                raw
                if field == "running_time"
                else plain.clean_money_text(raw, field == "budget")
            )
            pattern = (
                r"^[0-9]*\s*m"
                if field == "running_time"
                else f"{plain.SCALED_MONEY_PATTERN}|{plain.GROUPED_MONEY_PATTERN}"
            )
            if not re.search(pattern, cleaned, re.IGNORECASE):
                yield rec_pos, field, raw, cleaned


@expected
def records_with_field(data):
    pages = (
        page for page in all_pages(data) if page["fields"].get("Arabic") is not None
    )
    return [
        (page["rec_pos"], page["url"], texts(page["fields"]["Arabic"]))
        for page in pages
    ]


@expected
def non_text_values(data):
    for page in first_records(data):
        for key in ("Box office", "Budget"):
            value = page["fields"].get(key)
            if json_type(value) not in ("text", "null"):
                n_elements = len(value) if isinstance(value, list) else None
                yield page["rec_pos"], key, json_type(value), n_elements, joined(value)


@expected
def missing_titles_and_dates(data):
    columns = ("title_kaggle", "title_wiki", "release_date_kaggle", "release_date_wiki")
    return [
        {**pair, "column_name": name}
        for pair in pairs(data)
        for name in columns
        if not pair[name]
    ]


@expected
def title_disagreements(data):
    return [
        pair
        for pair in pairs(data)
        if pair["title_wiki"] is None or pair["title_wiki"] != pair["title_kaggle"]
    ]


@expected
def false_matches(data):
    return filter(_is_false_match, pairs(data))


@expected
def source_pair_density(data):
    rows, epoch = join_sources(data), date(1970, 1, 1)
    dates = [(row["release_date_wiki"], row["release_date_kaggle"]) for row in rows]
    points_by_measure = {
        **{
            name: [(row["page"][infobox_column], row["row"][name]) for row in rows]
            for name, infobox_column in plain.MEASURE_TO_INFOBOX_COLUMN.items()
        },
        "release_date": [
            ((x - epoch).days, (y - epoch).days) for x, y in dates if x and y
        ],
    }
    points_by_measure["revenue_under_billion"] = [
        (x, y) for x, y in points_by_measure["revenue"] if x is not None and x < 1e9
    ]
    for name, points in points_by_measure.items():
        axes = [[_round_or_zero(value) for value in axis] for axis in zip(*points)]
        ranges = [(min(axis), max(axis)) for axis in axes]
        bins = [
            [
                min(9, int(10 * (value - low) / (high - low))) if high > low else 0
                for value in axis
            ]
            for axis, (low, high) in zip(axes, ranges)
        ]
        for cell, count in Counter(zip(*bins)).items():
            yield name, *cell, count, *ranges[0], *ranges[1]


@expected
def source_agreement(data):
    for name, infobox_column in plain.MEASURE_TO_INFOBOX_COLUMN.items():
        points = [
            (
                _round_or_zero(pair["page"][infobox_column]),
                _round_or_zero(pair["row"][name]),
            )
            for pair in pairs(data)
        ]
        coverage = Counter((x != 0, y != 0) for x, y in points)
        xs, ys = ([point[axis] for point in points if all(point)] for axis in (0, 1))
        abs_diffs = [abs(x - y) for x, y in zip(xs, ys)]
        correlation = (
            statistics.correlation(xs, ys)
            if len(set(xs)) > 1 and len(set(ys)) > 1
            else None
        )
        counts = (
            coverage[True, True],
            coverage[True, False],
            coverage[False, True],
            coverage[False, False],
            abs_diffs.count(0),
        )
        yield name, *counts, (
            statistics.fmean(abs_diffs) if abs_diffs else None
        ), correlation


@expected
def duplicate_id_audit(data):
    for imdb_id, pages in grouped(get_film_records(data), "imdb_id").items():
        if len(pages) > 1:
            n_urls, n_versions = (
                len({page[name] for page in pages} - {None})
                for name in ("url", "rec_json")
            )
            n_truncated = sum(
                bool(
                    imdb_id
                    and re.match("[0-9]", page["imdb_link"].partition(imdb_id)[2])
                )
                for page in pages
            )
            yield imdb_id, len(pages), pages[0][
                "rec_pos"
            ], n_urls, n_versions, n_truncated


@expected
def synonym_conflicts(data):
    collisions = defaultdict(list)
    for page in all_pages(data):
        for name, keys in FIELD_SYNONYMS.items():
            present_keys = [key for key in keys if key in page["fields"]]
            for dropped_key in present_keys[1:]:
                collisions[name, present_keys[0], dropped_key].append(
                    (page[name], texts(page["fields"][dropped_key]))
                )
    for collision_key, values in collisions.items():
        overriding_values = [
            selected
            for selected, dropped in values
            if dropped is not None and dropped != selected
        ]
        yield *collision_key, len(values), len(
            overriding_values
        ), overriding_values.count(None)


@expected
def join_coverage(data):
    sources = (
        get_film_records(data),
        plain.get_all_metadata(data),
        plain.get_non_adult_metadata(data),
    )
    id_counters = [
        Counter(row["imdb_id"] for row in rows if row["imdb_id"]) for rows in sources
    ]
    for imdb_id in {*id_counters[0], *id_counters[1]}:
        counts = [counter[imdb_id] for counter in id_counters]
        drop_reasons = [
            reason
            for reason, count in zip(("no_infobox", "no_metadata", "filtered"), counts)
            if not count
        ]
        yield imdb_id, *counts, (
            drop_reasons[0]
            if drop_reasons
            else "matched" if counts[2] == 1 else "multiplied"
        )


@expected
def orphan_ratings(data):
    metadata_ids = {plain.integer(row["id"]) for row in plain.get_all_metadata(data)}
    non_adult_ids = {
        plain.integer(row["id"]) for row in plain.get_non_adult_metadata(data)
    }
    id_checks = {
        "no_metadata": metadata_ids,
        "filtered": non_adult_ids,
        "no_infobox": {pair["id"] for pair in pairs(data)},
    }
    for movie_id, rows in grouped(data.rows("ratings"), "movie_id").items():
        reasons = (
            ["null_id"]
            if movie_id is None
            else [reason for reason, ids in id_checks.items() if movie_id not in ids]
        )
        if reasons:
            yield movie_id, reasons[0], len(rows), len(
                {row["user_id"] for row in rows} - {None}
            )


@expected
def repair_split_rows(data):
    for head, tail in pairwise(plain.get_all_metadata(data)):
        head_values, tail_values = (
            [row[name] for name in METADATA_COLUMNS] for row in (head, tail)
        )
        is_head = head_values[0] in ("True", "False") and set(head_values[9:]) == {None}
        if (
            is_head
            and tail_values[0] not in ("True", "False", None)
            and set(tail_values[13:]) == {None}
        ):
            yield head["row_pos"], tail["row_pos"], *head_values[
                :8
            ], f"{head_values[8] or ''}\n{tail_values[0]}", *tail_values[1:13]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@expected
def link_by_title(data, metadata=None):
    def normalize_title(title):
        return re.sub(
            "[^a-z0-9]",
            "",
            unicodedata.normalize("NFD", title or "").lower().removesuffix(" (film)"),
        )

    metadata = plain.get_non_adult_metadata(data) if metadata is None else metadata
    films = [
        (normalize_title(row["title"]), plain.iso_date(row["release_date"]), row)
        for row in metadata
    ]
    for page in get_film_records(data):
        title, year = normalize_title(page["title"]), page["fields"].get("year")
        if page["imdb_id"] is None and title and type(year) is int:
            dated_films = (
                (film_title, abs(day.year - year), row)
                for film_title, day, row in films
                if film_title and day
            )
            within_one_year = (film for film in dated_films if film[1] <= 1)
            scored = [
                (
                    edit_distance(title, film_title),
                    year_diff,
                    row["row_pos"],
                    row["imdb_id"],
                )
                for film_title, year_diff, row in within_one_year
            ]
            if candidates := [candidate for candidate in scored if candidate[0] <= 1]:
                distance, year_diff, row_pos, imdb_id = min(candidates)
                yield page["rec_pos"], row_pos, imdb_id, distance, year_diff, len(
                    candidates
                )


@expected
def build_repaired_catalog(data):
    repaired_rows = {
        row_pos: dict(zip(METADATA_COLUMNS, values))
        for row_pos, _, *values in repair_split_rows(data)
    }
    rows = [
        row | repaired_rows.get(row["row_pos"], {})
        for row in plain.get_non_adult_metadata(data)
    ]
    rows = [
        row | {"imdb_id": row["imdb_id"] and row["imdb_id"].strip(" ").lower()}
        for row in rows
    ]
    linked_ids = {
        rec_pos: imdb_id
        for rec_pos, _, imdb_id, _, _, n_candidates in link_by_title(data, rows)
        if n_candidates == 1
    }
    linked_pages = [
        page | {"imdb_id": linked_ids.get(page["rec_pos"])}
        for page in get_film_records(data)
    ]
    return plain.join_pages_to_metadata(
        plain.deduplicate_by_key(get_film_records(data) + linked_pages, "imdb_id"),
        map(plain.typed, rows),
    )


@expected
def film_credits(data):
    roles = (
        "director",
        "producers",
        "writers",
        "starring",
        "cinematography",
        "editors",
        "composers",
    )
    credits = [
        (page["imdb_id"], role, person, billing)
        for page in first_records(data)
        if page["imdb_id"]
        for role in roles
        for billing, person in enumerate(_clean_credit_names(page[role]), 1)
    ]
    n_films = Counter(
        person for _, person in {(imdb_id, person) for imdb_id, _, person, _ in credits}
    )
    return [(*credit, n_films[credit[2]]) for credit in credits]


@expected
def film_attributes(data):
    for film in plain.get_distinct_films(data):
        for column in LIST_LITERAL_COLUMNS:
            names = map(
                "".join,
                re.findall(r"""'name': (?:'([^']*)'|"([^"]*)")""", film[column] or ""),
            )
            for position, name in enumerate(dict.fromkeys(filter(None, names)), 1):
                yield film["movie_id"], column, name, position


@expected
def genre_decade_finance(data):
    groups = defaultdict(list)
    for film in plain.deduplicate_by_key(pairs(data), "imdb_id"):
        if (
            (film["budget"] or 0) > 0
            and (film["revenue"] or 0) > 0
            and film["release_date"]
        ):
            for genre in {
                None,
                *re.findall("'name': '([^']*)'", film["genres"] or ""),
            } - {""}:
                for decade in (None, film["release_date"].year // 10 * 10):
                    groups[genre, decade].append((film["budget"], film["revenue"]))
    for group_key, films in groups.items():
        n_profitable = sum(revenue - budget >= 1 for budget, revenue in films)
        median_ratio = statistics.median(revenue / budget for budget, revenue in films)
        yield *group_key, len(films), n_profitable, *map(sum, zip(*films)), median_ratio


@expected
def director_track_record(data):
    films_by_director = defaultdict(list)
    for film in plain.deduplicate_by_key(pairs(data), "imdb_id"):
        for director in (
            _clean_credit_names(film["director"]) if film["release_date"] else []
        ):
            revenue = film["revenue"] if (film["revenue"] or 0) > 0 else None
            films_by_director[director].append(
                (film["imdb_id"], film["release_date"], revenue)
            )
    for director, films in films_by_director.items():
        for imdb_id, release_date, revenue in films:
            days_since_prior = [
                (release_date - other_date).days
                for _, other_date, _ in films
                if other_date < release_date
            ]
            prior_revenues = [
                other_revenue
                for _, other_date, other_revenue in films
                if other_date < release_date and other_revenue
            ]
            mean_prior_revenue = (
                statistics.fmean(prior_revenues) if prior_revenues else None
            )
            yield director, imdb_id, release_date, revenue, len(
                days_since_prior
            ), mean_prior_revenue, min(days_since_prior, default=None)


@expected
def stream_parse_failures(data):
    failure_flags = defaultdict(list)
    for page in plain.delivered_pages(data):
        for name, value in plain.get_quantity_values(page["fields"]).items():
            if joined(value) is not None:
                has_failed = page[name] is None or (
                    name == "running_time" and page[name] == 0
                )
                failure_flags[page["delivered_at"].date().replace(day=1), name].append(
                    has_failed
                )
    return [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in failure_flags.items()
    ]


def _compute_hop_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


@expected
def film_identity_clusters(data):
    adjacency = defaultdict(list)
    pages = {page["rec_pos"]: page for page in get_film_records(data)}
    for rec_pos, page in pages.items():
        for match_key in (
            (name, page[name]) for name in ("imdb_id", "url") if page[name]
        ):
            adjacency[rec_pos].append(match_key)
            adjacency[match_key].append(rec_pos)
    for rec_pos, page in pages.items():
        cluster = [
            node for node in _compute_hop_distances(rec_pos, adjacency) if node in pages
        ]
        imdb_ids = {pages[node]["imdb_id"] for node in cluster} - {None}
        yield rec_pos, page["imdb_id"], min(cluster), len(cluster), len(imdb_ids)


def _build_costar_graph(data):
    credits = (
        page["starring"] or [] for page in first_records(data) if page["imdb_id"]
    )
    casts = [{name.strip(" ") for name in names} - {""} for names in credits]
    costars = defaultdict(set)
    for performer, costar in (pair for cast in casts for pair in permutations(cast, 2)):
        costars[performer].add(costar)
    return casts, costars


@expected
def performer_rank(data):
    _, costars = _build_costar_graph(data)
    scores = dict.fromkeys(costars, 1.0)
    for _ in range(150):
        contributions = {
            name: score / len(costars[name]) for name, score in scores.items()
        }
        scores = {
            name: 0.15 + 0.85 * sum(map(contributions.get, neighbors))
            for name, neighbors in costars.items()
        }
    return [(name, len(costars[name]), score) for name, score in scores.items()]


@expected
def performer_separation(data):
    casts, costars = _build_costar_graph(data)
    n_films = Counter(name for cast in casts for name in cast)
    distances = _compute_hop_distances(
        min(n_films, key=lambda name: (-n_films[name], name), default=None), costars
    )
    return [(name, count, distances.get(name)) for name, count in n_films.items()]


def get_latest_ratings(data) -> list[dict]:
    """Return the latest valid rating for each user and film, sorted oldest first."""

    def recency_key(row):
        return (
            -math.inf if row["rated_epoch"] is None else row["rated_epoch"],
            row["movie_id"],
            row["rating"],
        )

    non_null_rows = (
        row
        for row in data.rows("ratings")
        if None not in (row["user_id"], row["movie_id"], row["rating"])
    )
    sorted_rows = sorted(
        (row for row in non_null_rows if 0.5 <= row["rating"] <= 5), key=recency_key
    )
    return sorted(
        {(row["user_id"], row["movie_id"]): row for row in sorted_rows}.values(),
        key=recency_key,
    )


@expected
def rating_biases(data):
    if not (rows := get_latest_ratings(data)):
        return []
    ratings = np.array([row["rating"] for row in rows])
    _, user_idx = np.unique([row["user_id"] for row in rows], return_inverse=True)
    movie_ids, film_idx = np.unique(
        [row["movie_id"] for row in rows], return_inverse=True
    )
    n_users = np.bincount(film_idx)
    film_biases = np.zeros(len(movie_ids))
    for _ in range(300):
        user_biases = np.bincount(
            user_idx, ratings - ratings.mean() - film_biases[film_idx]
        ) / (np.bincount(user_idx) + 10)
        film_biases = np.bincount(
            film_idx, ratings - ratings.mean() - user_biases[user_idx]
        ) / (n_users + 10)
    columns = (
        movie_ids,
        n_users,
        np.bincount(film_idx, ratings) / n_users,
        ratings.mean() + film_biases,
    )
    return zip(*(column.tolist() for column in columns))


@expected
def preview_catalog_changes(data):
    base_metadata = [
        history[0]
        for history in plain.get_film_versions(data).values()
        if history[0]["file_id"] is None
    ]
    before = {
        row["kaggle_id"]: row
        for row in plain.join_pages_to_metadata(first_records(data), base_metadata)
    }
    after = {row["kaggle_id"]: row for row in refresh_catalog_incrementally(data)}
    yield from ((film_id, "inserted", None) for film_id in after.keys() - before.keys())
    yield from ((film_id, "deleted", None) for film_id in before.keys() - after.keys())
    for film_id in before.keys() & after.keys():
        if changed_columns := [
            name
            for name in CATALOG_COLUMNS
            if before[film_id][name] != after[film_id][name]
        ]:
            yield film_id, "updated", changed_columns


@expected
def repeated_deliveries(data):
    for table in ("infobox_files", "metadata_files", "rating_files"):
        for body, (first, *duplicates) in grouped(
            plain.read_in_delivery_order(data, table), "body"
        ).items():
            yield from (
                (table, file["file_id"], file["delivered_at"], first["file_id"])
                for file in duplicates
                if body
            )


@expected
def ratings_before_release(data):
    ratings_by_movie = grouped(data.rows("ratings"), "movie_id")
    for film in plain.get_distinct_films(data):
        epochs = (
            row["rated_epoch"]
            for row in ratings_by_movie.get(film["movie_id"], [])
            if row["rated_epoch"] is not None
        )
        rating_dates = [
            date(1970, 1, 1) + timedelta(seconds=epoch)
            for epoch in epochs
            if 0 <= epoch < 253_402_300_800
        ]
        release_date = plain.iso_date(film["release_date"])
        if release_date and (
            n_early := sum(rating_date < release_date for rating_date in rating_dates)
        ):
            yield film["movie_id"], release_date, len(
                rating_dates
            ), n_early, n_early / len(rating_dates)
