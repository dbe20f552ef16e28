"""Compare jobs that have exact results against their SQL or brute-force reference implementations."""

import json

import pytest

from reelwright.jobs import all_jobs
from reelwright.statements import sql_statements
from tests.support.brute_force import EXPECTED
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import page
from tests.support.tables import write_dataset

JOBS, STATEMENTS = all_jobs(), sql_statements()
EXACT_JOBS = sorted({*STATEMENTS, *EXPECTED})
JOBS_WITH_LARGE_INPUT_PATH = (
    "append_rating_files",
    "catalog_with_ratings",
    "describe_measures",
    "director_track_record",
    "film_credits",
    "film_identity_clusters",
    "film_rating_stats",
    "genre_decade_finance",
    "metadata_history",
    "repair_split_rows",
    "similar_films",
    "source_pair_density",
    "stream_enriched_ratings",
    "stream_rating_sessions",
)
# These jobs use iterative solvers, so they need a looser tolerance.
TOLERANCE_BY_JOB = {"performer_rank": 1e-7, "rating_biases": 1e-7}


def assert_job_matches_expected(spark, name, dataset):
    expected = (
        dataset.query(STATEMENTS[name])
        if name in STATEMENTS
        else EXPECTED[name](dataset)
    )
    assert_same_rows(
        JOBS[name](spark, dataset.path), expected, TOLERANCE_BY_JOB.get(name, 1e-9)
    )


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
def test_job_matches_expected_with_hot_key_splitting(spark, films, as_if_large, name):
    assert_job_matches_expected(spark, name, films)


def test_performer_rank_with_heavily_overlapping_casts(spark, tmp_path):
    casts = ["abcdefx", "abcdefy", "abcdez", "abcx", "fxy"]
    pages = [json.dumps(page(i, Starring=list(cast))) for i, cast in enumerate(casts)]
    assert_job_matches_expected(
        spark, "performer_rank", write_dataset(tmp_path, infoboxes=enumerate(pages))
    )
