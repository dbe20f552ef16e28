"""Streaming jobs must match the batch result regardless of micro-batch boundaries, input order or restarts."""

import random
from itertools import accumulate

import pytest

from reelwright.jobs import all_jobs
from reelwright.operators import skew
from reelwright.sources.datasets import read_table
from reelwright.statements import sql_statements
from tests.support.brute_force import EXPECTED
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_at
from tests.support.tables import write_rows

# Job name -> (source table, sink table).
STREAMS = {
    "stream_rating_counts": ("ratings", "rating_counts"),
    "stream_daily_ratings": ("ratings", "daily_ratings"),
    "stream_latest_ratings": ("ratings", "latest_ratings"),
    "stream_enriched_ratings": ("ratings", "enriched_ratings"),
    "stream_rating_sessions": ("ratings", "session_films"),
    "stream_first_film_records": ("infoboxes", "first_film_records"),
    "stream_parse_failures": ("infobox_files", "parse_failures"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_unordered_input_and_failures_before_and_after_commit(
    spark, films, tmp_path, monkeypatch, name
):
    source_table, sink_table = STREAMS[name]
    rows = random.Random(0).sample(
        films.rows(source_table), len(films.rows(source_table))
    )
    write_rows(
        tmp_path / "film_metadata.parquet", "film_metadata", films.rows("film_metadata")
    )

    def write_batch_and_run(batch_index):
        write_rows(
            tmp_path / f"{source_table}.parquet" / f"{batch_index}.parquet",
            source_table,
            rows[batch_index::4],
        )
        return all_jobs()[name](spark, str(tmp_path), str(tmp_path / "out"))

    write_batch_and_run(0)
    with stopped_at(sink_table, after_commit=True):
        write_batch_and_run(1)
    with stopped_at(sink_table):
        write_batch_and_run(2)
    expected = (
        EXPECTED[name](films)
        if name in EXPECTED
        else films.query(sql_statements()[name])
    )
    assert_same_rows(write_batch_and_run(3), expected)

    # Rerun with no new input, forcing the large-table read path.
    monkeypatch.setattr(skew, "TASK_BYTES", 0)
    assert_same_rows(
        all_jobs()[name](spark, str(tmp_path), str(tmp_path / "out")), expected
    )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        all_jobs()["stream_rating_counts"](spark, str(tmp_path))
