import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelwright.llm import impact_search
from reelwright.llm.impact_search import Shard, build_index
from reelwright.llm.queries import nearest_embeddings, get_reference_sql
from tests.llm.support import run_sql
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize("kind", ["dense", "sparse", "tied"])
def test_results_are_exact_across_shards_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(impact_search, "BLOCK_QUERIES", 12)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 12))
    if kind == "sparse":
        matrix *= rng.random(matrix.shape) < 0.15
    if kind == "tied":
        matrix = np.sign(matrix)
        matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = spark.createDataFrame(vectors.items(), SCHEMA)
    result_df = build_index(embeddings_df, shard_components=6000).search(
        embeddings_df.filter("vec_id % 50 = 0"), k=5
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(0, 1500, 50), 5))


def test_query_terminates_early_on_skewed_postings(spark):
    matrix = np.random.default_rng(2).pareto(1.5, size=(2000, 16))
    (row,) = build_index(
        spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA)
    ).shards.collect()
    shard = Shard({name: np.array(values) for name, values in row.asDict().items()})
    candidates, n_postings_read = shard.possible_members(shard.vectors[0], 10)
    assert set(np.argsort(shard.vectors @ shard.vectors[0])[-10:]) <= set(candidates)
    assert n_postings_read < matrix.size / 2 and len(candidates) < 200


def test_index_writes_one_row_group_per_shard(spark):
    embeddings_df = spark.createDataFrame(
        [(vec_id, [1.0, -0.5]) for vec_id in range(400)], SCHEMA
    )
    index = build_index(embeddings_df, shard_components=40)
    assert (
        sum(pq.read_metadata(file).num_row_groups for file in index.shards.inputFiles())
        == index.n_shards
        == 20
    )


def test_search_handles_edge_case_rows(spark):
    valid_vectors = {
        -7: [0.5, -0.25],
        0: [0.0, 0.0],
        1: [],
        2: [-1e-9],
        3: [1.0, 2.0, 3.0],
        2**62: [1e6, -1e6],
    }
    invalid_rows = [
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e300]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_vectors.items(), *valid_vectors.items(), (3, [9.0]), *invalid_rows],
        SCHEMA,
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS shard", "4 AS score"
    )
    assert_same_rows(
        build_index(embeddings_df).search(embeddings_df, k=10),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )


def test_empty_index_or_queries_return_no_results(spark):
    embeddings_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert build_index(embeddings_df.limit(0)).search(embeddings_df, k=3).isEmpty()
    assert build_index(embeddings_df).search(embeddings_df.limit(0), k=3).isEmpty()
    assert build_index(embeddings_df).search(
        embeddings_df, k=3, skip_own=False
    ).collect() == [(1, 1, 1, 1024**2)]


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        nearest_embeddings(spark, corpus),
        run_sql(corpus, get_reference_sql("nearest_embeddings")),
    )
