"""Test the tables that jobs write and how jobs handle failures, interruptions and reruns."""

import json
import math
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelwright import cli
from reelwright.operators import columns
from reelwright.operators.normalize import UnparseableValueError
from reelwright.plans import audits, catalog, deliveries, infoboxes, ratings, updates
from reelwright.sources.datasets import read_table
from reelwright.sources.tables import FolderTable
from tests.support import brute_force, plain_rules
from tests.support.compare import assert_same_rows, collect_as_dicts
from tests.support.failures import stopped_at
from tests.support.odd_rows import build_csv_body, film, page
from tests.support.tables import write_dataset

RATING = (1, 7_000_000_001, 4.5, 86_401)


def write_single_film_dataset(folder, **metadata):
    rows_by_table = {
        "infoboxes": [(0, json.dumps(page(1)))],
        "film_metadata": [{"row_pos": 0, **film(1, **metadata)}],
    }
    return write_dataset(folder, **rows_by_table, ratings=[RATING])


def read_stored_table(spark, folder, table_name):
    return FolderTable(spark, str(folder), table_name).read()


def test_cli_loads_source_files_idempotently_and_runs_jobs(spark, tmp_path, capsys):
    files = {
        "infoboxes": json.dumps(
            [page(1, Budget="$2 million"), page(1, Budget="$3 million")], indent=1
        ),
        "metadata": "".join(
            f"extra.column,{line}\r\n" for line in build_csv_body(film(1)).splitlines()
        ),
        "ratings": "userId,movieId,rating,timestamp\n1,7000000001,4.5,86401\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    load_args = ["load", *(f"--{name}={tmp_path / name}" for name in (*files, "out"))]
    cli.main(load_args)
    cli.main(load_args)
    (tmp_path / "infoboxes").write_text(files["infoboxes"][:-1])
    with pytest.raises(ValueError, match="not a valid JSON array"):
        cli.main(load_args)
    assert_same_rows(
        read_stored_table(spark, tmp_path / "out", "movies").select("budget"), [(2e6,)]
    )
    assert_same_rows(read_stored_table(spark, tmp_path / "out", "ratings"), [RATING])

    cli.main(
        [
            "run",
            "build_catalog",
            "--data",
            write_single_film_dataset(tmp_path / "data").path,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 1
    cli.main(["list"])
    assert "similar_films: Find" in capsys.readouterr().out


def test_interrupted_metadata_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, films, tmp_path
):
    store = updates.MetadataStore(spark, str(tmp_path))
    files_df = read_table(spark, films.path, "metadata_files")
    store.start(read_table(spark, films.path, "film_metadata"))
    initial_rows = collect_as_dicts(store.films.read())
    with stopped_at("films"):
        store.apply(files_df)
    assert_same_rows(store.films.read(), initial_rows)

    store.apply(files_df)
    assert_same_rows(
        updates.upsert_metadata(spark, films.path, str(tmp_path)),
        brute_force.upsert_metadata(films),
    )
    n_versions = sum(
        row["file_id"] is not None
        for history in plain_rules.get_film_versions(films).values()
        for row in history
    )
    assert (
        store.rejected.read().count()
        == len(plain_rules.delivered_metadata(films)) - n_versions
    )


def test_incremental_catalog_handles_out_of_order_files_and_interruption(
    spark, films, tmp_path
):
    incremental = updates.IncrementalCatalog(spark, str(tmp_path))
    incremental.start(
        infoboxes.read_records(spark, films.path),
        read_table(spark, films.path, "film_metadata"),
    )
    file_dfs = [
        read_table(spark, films.path, name)
        for name in ("infobox_files", "metadata_files")
    ]
    is_after_cutoff = F.to_date("delivered_at") > date(2020, 4, 1)
    incremental.apply(*(df.filter(is_after_cutoff) for df in file_dfs))
    with stopped_at("catalog"):
        incremental.apply(*(df.filter(~is_after_cutoff) for df in file_dfs))
    incremental.apply(*(df.filter(~is_after_cutoff) for df in file_dfs))
    assert_same_rows(
        incremental.catalog.read(), brute_force.refresh_catalog_incrementally(films)
    )


def test_valid_and_quarantined_rating_counts_sum_to_input_count(spark, films, tmp_path):
    quarantine_df = ratings.rating_validation(spark, films.path, str(tmp_path))
    valid_df = read_stored_table(spark, tmp_path, "sound_ratings")
    assert valid_df.count() == valid_df.dropna().distinct().count()
    assert valid_df.count() + quarantine_df.agg(F.sum("n_rejected")).first()[0] == len(
        films.rows("ratings")
    )


def test_valid_delivered_metadata_is_stored_with_typed_columns(spark, films, tmp_path):
    deliveries.validate_metadata_files(spark, films.path, str(tmp_path))
    non_adult_rows = (
        row for row in plain_rules.delivered_metadata(films) if row["adult"] == "False"
    )
    expected = [
        plain_rules.typed(row)
        for row in non_adult_rows
        if not plain_rules.find_unparsable_columns(row)
    ]
    assert_same_rows(
        read_stored_table(spark, tmp_path, "sound_metadata").drop("video"), expected
    )


def test_stored_pages_keep_alternate_titles_and_dense_extra_fields(spark, tmp_path):
    pages = [
        page(0, Rare="x", French="Un", Narrator="N"),
        page(1, Narrator=["M"]),
        *map(page, range(2, 10)),
    ]
    dataset = write_dataset(
        tmp_path / "data",
        infoboxes=enumerate(map(json.dumps, [*pages, page(0, Rare="again")])),
    )
    infoboxes.clean_infoboxes(spark, dataset.path, str(tmp_path))
    extra_fields_df = read_stored_table(spark, tmp_path, "film_pages").drop(
        *infoboxes.PAGE_COLUMNS
    )
    assert extra_fields_df.columns == ["alt_titles", "narrator", "year"]
    assert_same_rows(
        extra_fields_df.drop("year"),
        [({"French": ["Un"]}, ["N"]), (None, ["M"]), *[(None, None)] * 8],
    )


def test_wide_table_contains_every_record_and_key(spark, films, tmp_path):
    report_df = infoboxes.widen_records(spark, films.path, str(tmp_path))
    non_null_counts, array_keys = Counter(), set()
    for key, value in (
        entry
        for record in plain_rules.all_pages(films)
        for entry in record["fields"].items()
    ):
        non_null_counts[key] += value is not None
        array_keys |= {key} if isinstance(value, list) else set()
    expected = [
        (key, "array<string>" if key in array_keys else "string", count)
        for key, count in non_null_counts.items()
    ]
    assert_same_rows(report_df.drop("column_name"), expected)

    wide_df = read_stored_table(spark, tmp_path, "wide_infoboxes")
    assert wide_df.count() == len(films.rows("infoboxes"))
    assert (
        len(
            {
                name.lower()
                for name in wide_df.columns
                if re.fullmatch(r"\w+", name, re.ASCII)
            }
        )
        == len(non_null_counts) + 1
    )


def test_crosstab_with_over_ten_thousand_distinct_ratings_is_split_into_column_groups(
    spark, tmp_path
):
    dataset = write_dataset(
        tmp_path / "data", ratings=[(1, i % 3, i / 8, 0) for i in range(10_001)]
    )
    cells_df = ratings.rating_crosstab(spark, dataset.path, str(tmp_path))
    assert_same_rows(cells_df, [(i % 3, i / 8, i + 1, 1) for i in range(10_001)])
    assert collect_as_dicts(
        read_stored_table(spark, tmp_path, "rating_crosstab_11")
    ) == [{"movie_id": 1, "rating_1250_0": 1}]


def test_keys_exceeding_max_table_width_are_split_into_column_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(columns, "GROUP_WIDTH", 2)
    monkeypatch.setattr(columns, "MAX_TABLE_WIDTH", 2)
    dataset = write_dataset(
        tmp_path / "data",
        infoboxes=[(0, '{"A": 1, "B": 2, "a": 3, "b": null, "c": 5}'), (1, "[]")],
    )
    report_df = infoboxes.widen_records(spark, dataset.path, str(tmp_path)).drop(
        "column_type"
    )
    assert_same_rows(
        report_df,
        [
            ("A", "a", 1),
            ("B", "b", 1),
            ("a", "g2__a", 1),
            ("b", "g2__b", 0),
            ("c", "g3__c", 1),
        ],
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "wide_infoboxes_3"), [(0, "5"), (1, None)]
    )


def test_merged_columns_compare_json_values_semantically(spark, tmp_path):
    fields = [
        '"same": {"a": [1, 100, 0.5, 0], "b": "1.0"}, "kind": "x", "order": [1, 2], "gap": null, "digits": "1.0"',
        '"same": {"b": "1.0", "a": [1.0, 1e2, 5e-1, -0e0]}, "kind": ["x"], "order": [2, 1], "digits": "1"',
        '"gap": "only on a page without metadata"',
    ]
    pages = [
        (i, f"{json.dumps(page(i))[:-1]}, {extra}}}") for i, extra in enumerate(fields)
    ]
    dataset = write_dataset(
        tmp_path,
        infoboxes=pages,
        film_metadata=[{"row_pos": i, **film(i)} for i in (0, 1)],
    )
    actual_df = audits.merged_constant_columns(spark, dataset.path).filter(
        "origin = 'infobox'"
    )
    expected = {"same": 1, "kind": 2, "order": 2, "gap": 1, "digits": 2, "year": 1}
    assert dict(actual_df.select("column_name", "n_values").collect()) == expected
