"""Test source mixing against a sequential Sainte-Lague allocation of blocks."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tapewatch.llm.mixing import (
    MixConfig,
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from tests.llm.corpus import documents, collect_multiset

RECIPE = MixConfig(
    cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2, block_words=10, shards=4
)

# Sorted by code point with nulls last, the sources have weights 5, 2, 1, 5 and 2 and share a 15,000-word budget.
# Three of them reach the two-epoch cap.
SIZES = {"": 500, "Z": 4_000, "a": 4_300, "\uff21": 0, None: 1_200}
TARGETS = {"": 1_000, "Z": 11_600 * 2 / 3, "a": 11_600 / 3, "\uff21": 0, None: 2_400}


def make_synthetic_rows() -> list[tuple]:
    rng, rows = random.Random(10), []
    for source, size in SIZES.items():
        boundaries = [0, *sorted(rng.choices(range(size + 1), k=size // 40)), size]
        rows += [
            ("word \n" * (end - start), source)
            for start, end in zip(boundaries, boundaries[1:])
        ] + [(None, source)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, make_synthetic_rows()), RECIPE)


def test_sources_meet_targets_with_at_most_one_truncated_document_each(mix):
    rows = mix.documents.collect()
    assert len(rows) == len(make_synthetic_rows()) and all(
        0 <= row.taken <= 2 * row.size for row in rows
    )
    for source, target in TARGETS.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == SIZES[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= RECIPE.block_words
        assert (
            sum(row.taken not in (0, row.size, 2 * row.size) for row in source_rows)
            <= 1
        )


def test_quotas_match_sainte_lague_allocation(mix):
    allocated, quotas = Counter(), Counter()
    for block_index in range(1_500):
        source = max(
            TARGETS, key=lambda source: TARGETS[source] / (2 * allocated[source] + 1)
        )
        allocated[source] += 1
        quotas[block_index // 375, source] += 1
    assert collect_multiset(mix.quotas()) == Counter(
        (*key, blocks) for key, blocks in quotas.items()
    )


def test_spans_fill_every_block_with_sampled_words(mix):
    words_by_block = Counter()
    words_by_document = Counter()
    for span in mix.spans().orderBy("seat", "position").collect():
        assert span.position == words_by_block[span.seat]
        words_by_block[span.seat] += span.n_words
        words_by_document[span.doc_id] += span.n_words
    assert words_by_block == dict.fromkeys(range(1_500), RECIPE.block_words)
    assert words_by_document == Counter(
        dict(mix.documents.select("doc_id", "taken").collect())
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, mix, no_broadcast
):
    docs_df = documents(spark, make_synthetic_rows()[::-1], partitions=2)
    baseline = collect_multiset(mix.documents, "doc_id", "taken")
    assert (
        collect_multiset(plan_mix(docs_df, RECIPE).documents, "doc_id", "taken")
        == baseline
    )
    assert (
        collect_multiset(
            plan_mix(docs_df, replace(RECIPE, seed=1)).documents, "doc_id", "taken"
        )
        != baseline
    )


def test_mix_documents_follows_plan_without_shuffling_text(spark, mix):
    mixed_df = mix_documents(documents(spark, make_synthetic_rows()), RECIPE)
    planned_copies = {
        (row.doc_id,): int(row.taken / row.size + 0.5)
        for row in mix.documents.filter("size > 0").collect()
    }
    assert set(planned_copies.values()) == {0, 1, 2} and collect_multiset(
        mixed_df, "doc_id"
    ) == Counter(planned_copies)
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_upsampling_preserves_all_columns_of_edge_case_rows(
    spark, configured, broadcast_limit
):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d " * 50_000, "s"),
        (2, " ", "s"),
        (3, "e", None),
    ]
    docs_df = documents(spark, rows)
    selected_df = docs_df.filter("doc_id IS NULL OR doc_id = 1")
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        mixed_df = mix_documents(
            docs_df,
            MixConfig(named_weights({"s": 1}), budget=9, max_epochs=2, block_words=5),
        )
        assert mixed_df.columns == docs_df.columns and collect_multiset(
            mixed_df
        ) == collect_multiset(selected_df.union(selected_df))


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(documents(spark, []), RECIPE).isEmpty()
