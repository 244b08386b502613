"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapewatch.llm.metric_join import metric_join
from tapewatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    collect_multiset,
    make_dataframe,
    brute_force_components,
    make_edge_case_documents,
    vocabulary,
)

SHINGLE_SET_SCHEMA = pa.schema(
    [("region", pa.int64()), ("key", pa.int64()), ("shingles", pa.binary())]
)


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def are_near_duplicates(left: frozenset, right: frozenset) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def make_synthetic_rows() -> list[tuple]:
    """Build test documents for near-duplicate detection.

    Covers exact duplicates, variants on both sides of the similarity threshold, a chain of successive edits,
    texts exactly at the threshold, and texts with a shared prefix.
    """
    rng = random.Random(11)
    base_words, chain, shared_prefix, threshold_words = (
        vocabulary(rng, size) for size in (80, 60, 40, 104)
    )
    texts = [base_words] * 40 + [
        replace_random_words(rng, base_words, rng.randint(1, 4)) for _ in range(80)
    ]
    for _ in range(30):
        texts.append(chain := replace_random_words(rng, chain, 1))
    texts += [shared_prefix + vocabulary(rng, rng.randint(1, 40)) for _ in range(40)]
    texts += [
        threshold_words,
        threshold_words[:79],
        threshold_words[26:],
        ["Two", "WORDS"],
        ["two\t\n", "words"],
        ["É"],
        ["é"],
        ["la"] * 9,
        ["la"] * 5,
    ]
    return make_edge_case_documents() + list(
        zip(rng.sample(range(1_000, 9_000), len(texts)), map(" ".join, texts))
    )


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(task_cost=9_000, hot_frequency=10)],
    ids=["whole", "split"],
)
def test_connected_components_match_brute_force(spark, likeness):
    rows = make_synthetic_rows()
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    components = brute_force_components(
        ids, lambda i, j: are_near_duplicates(shingle_sets[i], shingle_sets[j])
    )
    assert collect_multiset(
        jaccard_components(documents(spark, rows), likeness)
    ) == Counter(zip(ids, map(len, shingle_sets), components))


def test_jaccard_join_returns_all_edges_between_distinct_sets(spark, no_broadcast):
    rows = list(enumerate(text for _, text in make_synthetic_rows()))
    members_df, edges_df = jaccard_join(documents(spark, rows))
    shingle_sets = {
        row.key: shingles(rows[row.doc_id][1]) for row in members_df.collect()
    }
    assert len(shingle_sets) == len({shingles(text) for _, text in rows})
    assert collect_multiset(edges_df) == Counter(
        pair
        for pair in combinations(sorted(shingle_sets), 2)
        if are_near_duplicates(*map(shingle_sets.get, pair))
    )


@pytest.mark.parametrize("task_cost", [15_000, 10**9])
def test_metric_join_finds_edges_across_partition_boundaries(spark, task_cost):
    rng = random.Random(12)
    starts = [1_000 * rng.randrange(4) + rng.randrange(45) for _ in range(300)]
    shingle_sets = [
        frozenset(range(start, start + rng.randint(40, 60))) for start in starts
    ]
    rows = [
        (0, key, np.array(sorted(members), np.uint64).tobytes())
        for key, members in enumerate(shingle_sets)
    ]
    expected = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if are_near_duplicates(shingle_sets[i], shingle_sets[j])
    ]
    assert collect_multiset(
        metric_join(
            make_dataframe(spark, rows, SHINGLE_SET_SCHEMA), 75, False, task_cost
        )
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, configured, broadcast_limit
):
    text = " ".join(vocabulary(random.Random(13), 60))
    expected_rows = [
        (2, f"{text} more", "a"),
        (5, None, "a"),
        (6, "", None),
        (7, " ", "a"),
        (None, "alone", "a"),
        (2, "two", "a"),
    ]
    docs_df = documents(
        spark,
        [
            (None, text, "b"),
            (3, text, "b"),
            *expected_rows,
            *[expected_rows[0]] * 20,
            expected_rows[1],
        ],
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
            documents(spark, expected_rows)
        )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
