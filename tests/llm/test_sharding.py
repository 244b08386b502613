"""Test that sharding assigns every row, balances shard sizes and keeps the edge cut small."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tapewatch.llm.sharding import assign_shards, build_star_edges
from tests.llm.corpus import collect_multiset, make_dataframe

ROW_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("size", pa.int64()), ("group", pa.int64())]
)
LINK_SCHEMA = pa.schema([("one", pa.int64()), ("other", pa.int64())])


def assert_balanced_and_contiguous(
    assignments, n_shards: int, tolerance: float
) -> None:
    total_size = sum(row.size or 1 for row in assignments)
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size or 1 for row in shard_rows) == pytest.approx(
            total_size / n_shards, rel=tolerance
        )


def test_only_oversized_groups_are_split_across_shards(spark, no_broadcast):
    rng = random.Random(4)
    groups = (
        [0] * 1_000
        + [1] * 150
        + [2] * 150
        + [group for group in range(3, 150) for _ in range(2 + group % 4)]
    )
    groups += range(1_000, 2_200)
    rng.shuffle(groups)
    docs_df = make_dataframe(
        spark,
        [(doc_id, rng.randint(50, 150), group) for doc_id, group in enumerate(groups)],
        ROW_SCHEMA,
    )
    assignments = assign_shards(
        docs_df, build_star_edges(docs_df, "group"), shards=8
    ).collect()

    assert sorted(row.doc_id for row in assignments) == list(range(len(groups)))
    assert_balanced_and_contiguous(assignments, 8, tolerance=0.02)
    shard_count_by_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in assignments}
    )
    assert {group for group, count in shard_count_by_group.items() if count > 1} == {0}


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(5)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(1_200)
        for _ in range(4)
    ]
    docs_df = make_dataframe(spark, [(node, 1) for node in range(1_200)], ROW_SCHEMA)
    assignments = assign_shards(
        docs_df,
        make_dataframe(spark, edges, LINK_SCHEMA).select("one", "other"),
        shards=4,
        max_steps=6,
    ).collect()

    assert_balanced_and_contiguous(assignments, 4, tolerance=0.05)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut about two thirds of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_assigns_every_row_despite_nulls_duplicates_and_invalid_edges(spark):
    rows = [
        (None, 5),
        (None, None),
        (1, 5),
        (1, 5),
        (2, 0),
        (3, -4),
        (4, 10**12),
        (5, None),
    ]
    edges_df = make_dataframe(
        spark, [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, 99)], LINK_SCHEMA
    ).select("one", "other")
    assignments_df = assign_shards(
        make_dataframe(spark, rows, ROW_SCHEMA), edges_df, shards=16
    )
    assert collect_multiset(assignments_df, "doc_id", "size", "key") == Counter(
        (*row, "extra") for row in rows
    )
    assert len(collect_multiset(assignments_df, "shard", "slot")) == len(rows)
    assert (
        len(collect_multiset(assignments_df.filter("doc_id IN (1, 2)"), "shard")) == 1
    )


def test_empty_input_returns_no_assignments(spark):
    docs_df = make_dataframe(spark, [], ROW_SCHEMA)
    assert assign_shards(
        docs_df, build_star_edges(docs_df, "group"), shards=16
    ).isEmpty()
