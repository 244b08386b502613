"""Test graph-based approximate nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tapewatch.llm.neighbours import build_index, measure_recall, search
from tests.llm.corpus import collect_multiset, make_dataframe

EMBEDDING_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)


def test_narrow_beam_search_has_high_recall_across_segments(spark, no_broadcast):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4_500, 16)) * rng.uniform(0.7, 1.3, (4_500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_dataframe(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA)
    index = build_index(embeddings_df, degree=8, segment_size=2_000)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    hits = (
        search(index, queries_df, k=10, beam=32).orderBy("query_id", "rank").toPandas()
    )

    scores = np.cumsum(vectors[::20, None].astype(float) * vectors, axis=2)[:, :, -1]
    np.fill_diagonal(scores[:, ::20], -np.inf)
    ground_truth = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    recall = np.mean(
        [hit.vec_id in ground_truth[hit.query_id // 20] for hit in hits.itertuples()]
    )
    assert index.n_segments == 2 and len(hits) == ground_truth.size and recall >= 0.9
    assert hits.score.tolist() == scores[hits.query_id // 20, hits.vec_id].tolist()
    assert measure_recall(index, queries_df, k=10, beam=32) == pytest.approx(recall)
    assert (
        measure_recall(
            build_index(embeddings_df, 8, 2_000, max_steps=0), queries_df, k=10, beam=32
        )
        < recall - 0.1
    )


def test_search_has_high_recall_within_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12_000, 64))
    vectors[::3] = vectors[0] / np.linalg.norm(vectors[0]) + rng.normal(
        0, 0.001, (4_000, 64)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    embeddings_df = make_dataframe(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA)
    hits = search(
        build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0"), k=20
    ).toPandas()

    scores = vectors[::20].astype(float) @ vectors.T
    np.fill_diagonal(scores[:, ::20], -np.inf)
    ground_truth = np.argpartition(-scores, 20, axis=1)[:, :20]
    is_true_neighbour = np.array(
        [hit.vec_id in ground_truth[hit.query_id // 20] for hit in hits.itertuples()]
    )
    assert len(hits) == ground_truth.size and is_true_neighbour.mean() >= 0.95
    assert is_true_neighbour[hits.query_id % 3 == 0].mean() >= 0.95


def test_results_are_independent_of_query_block_size(spark, monkeypatch):
    embeddings_df = make_dataframe(
        spark,
        list(
            enumerate(np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32))
        ),
        EMBEDDING_SCHEMA,
    )
    index = build_index(embeddings_df, degree=4, segment_size=400, max_steps=1)
    baseline = collect_multiset(search(index, embeddings_df, k=3, beam=8))
    monkeypatch.setattr("tapewatch.llm.neighbours.MAX_BLOCK_BYTES", 2_000)
    assert (
        collect_multiset(search(index, embeddings_df, k=3, beam=8)) == baseline
        and baseline.total() == 3 * 600
    )


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (4, [2, 5]),
        (4, [2, 5]),
        (5, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    embeddings_df = make_dataframe(
        spark,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, start=10)],
        EMBEDDING_SCHEMA,
    )
    hits_df = search(
        build_index(embeddings_df),
        embeddings_df.where("vec_id IN (1, 4) OR vec_id >= 10"),
        k=20,
    )
    assert [tuple(hit) for hit in hits_df.orderBy("query_id", "rank").collect()] == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0), (1, 4, 5, -1.0)],
        *[(4, 1, 2, 29.0), (4, 2, 1, 2.0), (4, 3, 5, -2.0), (4, 4, 3, -21.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_hits(spark, rows):
    embeddings_df = make_dataframe(spark, rows, EMBEDDING_SCHEMA)
    assert search(build_index(embeddings_df), embeddings_df, k=20).isEmpty()
