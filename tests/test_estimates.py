from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from reelwright.plans import estimates, profiles
from tests.support import plain_rules


def test_approx_raters_per_film(spark, many_films):
    users_by_movie = defaultdict(list)
    for row in many_films.rows("ratings"):
        if row["user_id"] is not None and row["movie_id"] is not None:
            users_by_movie[row["movie_id"]].append(row["user_id"])
            users_by_movie[None].append(row["user_id"])
    actual = estimates.approx_raters_per_film(spark, many_films.path).collect()
    assert Counter(row.movie_id for row in actual) == Counter(users_by_movie.keys())
    for movie_id, n_rows, approx_users in actual:
        assert n_rows == len(users_by_movie[movie_id])
        assert approx_users == pytest.approx(
            len(set(users_by_movie[movie_id])), rel=0.05, abs=2
        )


def test_approx_field_cardinality(spark, films):
    values_by_field = defaultdict(list)
    for page in plain_rules.all_pages(films):
        for key, value in page["fields"].items():
            values_by_field[key] += plain_rules.texts(value) or []
    actual = estimates.approx_field_cardinality(spark, films.path).collect()
    assert {row.field: row.n_values for row in actual} == {
        key: len(texts) for key, texts in values_by_field.items() if texts
    }
    for field, _, approx_distinct in actual:
        assert approx_distinct == pytest.approx(
            len(set(values_by_field[field])), rel=0.1, abs=3
        )


def test_approx_measure_quantiles(spark, many_films):
    columns = {
        "rated_epoch": [row["rated_epoch"] for row in many_films.rows("ratings")]
    }
    for name in ("budget", "revenue", "runtime", "popularity"):
        columns[name] = [
            plain_rules.decimal(row[name])
            for row in plain_rules.get_non_adult_metadata(many_films)
        ]
    actual = estimates.approx_measure_quantiles(spark, many_films.path).collect()
    assert len(actual) == 25
    for measure, pct, n_values, approx_value in actual:
        values = sorted(value for value in columns[measure] if value is not None)
        min_rank = bisect_left(values, approx_value) + 1
        max_rank = bisect_right(values, approx_value)
        rank_tolerance = n_values / 1000 + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= n_values * pct / 100
            <= max_rank + rank_tolerance
        )


def test_approx_hot_keys(spark, many_films):
    rows = many_films.rows("ratings")
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in ("movie_id", "user_id")
        if row[name] is not None
    )
    actual = {
        (name, value): n
        for name, value, n in estimates.approx_hot_keys(
            spark, many_films.path
        ).collect()
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * len(rows)
    }
    for key, approx_rows in actual.items():
        assert counts[key] >= 0.004 * len(rows)
        assert approx_rows == pytest.approx(counts[key], abs=0.001 * len(rows))


def test_sample_ratings_returns_ten_input_rows(spark, many_films):
    sample = Counter(
        map(tuple, profiles.sample_ratings(spark, many_films.path).collect())
    )
    assert sample.total() == 10 and sample <= Counter(
        tuple(row.values()) for row in many_films.rows("ratings")
    )
