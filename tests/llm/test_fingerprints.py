"""Test SimHash against a pure-Python reference, and near-duplicate search against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapewatch.llm.columns import WORD_PATTERN
from tapewatch.llm.fingerprints import (
    HAMMING_RADIUS,
    fingerprint_classes,
    near_fingerprints,
    simhash,
    build_table_masks,
)
from tapewatch.llm.staging import stage
from tests.llm.corpus import (
    documents,
    replace_random_words,
    collect_multiset,
    make_dataframe,
    brute_force_components,
    make_edge_case_documents,
    vocabulary,
)

FINGERPRINT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >> 63 else bits


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    ]
    return [
        to_signed_int64(rng.choice([centres[2], rng.choice(centres)]) ^ flip_mask)
        for flip_mask in flip_masks
    ]


def test_simhash_bits_match_weighted_majority_of_word_hashes(spark):
    docs_df = documents(spark, make_edge_case_documents())
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    hashes_expr = F.transform(words, lambda word: F.struct(word, F.xxhash64(word)))
    expected = Counter()
    for doc_id, word_hashes in (
        docs_df.select("doc_id", "text")
        .distinct()
        .select("doc_id", hashes_expr)
        .collect()
    ):
        weighted_hashes = [
            (min(len(word), 12), bits) for word, bits in set(word_hashes or [])
        ]
        bit_sums = [
            sum(
                weight if bits >> bit & 1 else -weight
                for weight, bits in weighted_hashes
            )
            for bit in range(64)
        ]
        expected[
            doc_id,
            to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)),
        ] += 1
    assert collect_multiset(simhash(docs_df)) == expected


def test_hamming_distance_grows_with_text_difference(spark):
    rng = random.Random(3)
    words = vocabulary(rng, 2_000)
    other_words = vocabulary(rng, 2_000)
    texts = [
        words,
        replace_random_words(rng, words, 4),
        words[:1_000] + other_words[:1_000],
        other_words,
    ]
    fingerprints = dict(
        simhash(documents(spark, list(enumerate(map(" ".join, texts))))).collect()
    )
    near_dist, half_dist, unrelated_dist = (
        hamming_distance(fingerprints[0], fingerprints[doc_id]) for doc_id in (1, 2, 3)
    )
    assert near_dist <= 3 < half_dist < unrelated_dist


def test_simhash_plan_has_no_python_udfs(spark, capsys):
    simhash(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert "partial_sum" in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("size", [0, 10**3, 10**7, 10**11])
def test_any_three_bits_are_excluded_by_some_table_mask(size):
    masks = build_table_masks(3, size)
    for bits in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in bits)
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize("radius", [8, HAMMING_RADIUS, 13])
def test_large_radius_masks_have_few_false_positives_and_no_false_negatives(radius):
    rng = random.Random(5)
    masks = build_table_masks(radius, 10**6)
    random_diffs = [rng.getrandbits(64) for _ in range(20_000)]
    assert (
        sum(mask & diff == 0 for diff in random_diffs for mask in masks)
        < len(random_diffs) / 100
    )
    scattered_diffs = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(20_000)
    ]
    contiguous_diffs = [2**radius - 1 << start for start in range(65 - radius)]
    assert all(
        any(mask & diff == 0 for mask in masks)
        for diff in scattered_diffs + contiguous_diffs
    )


@pytest.mark.parametrize("tile_size", [32, 1_024])
def test_finds_dense_clusters_and_chains_at_radius_boundary(spark, tile_size):
    rng = random.Random(6)
    values = make_clustered_fingerprints() + [
        to_signed_int64(rng.getrandbits(64)) for _ in range(500)
    ]
    for _ in range(400):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.choice([HAMMING_RADIUS, HAMMING_RADIUS + 1])
            )
        )
        values.append(rng.choice(values) ^ to_signed_int64(flip_mask))
    assert len(build_table_masks(HAMMING_RADIUS, len(set(values)))) > 1

    ids = list(range(len(values)))
    class_ids = brute_force_components(
        ids, lambda i, j: hamming_distance(values[i], values[j]) <= HAMMING_RADIUS
    )
    link_counts = [
        sum(hamming_distance(value, other) <= HAMMING_RADIUS for other in values) - 1
        for value in values
    ]
    result_df = fingerprint_classes(
        make_dataframe(spark, list(zip(ids, values)), FINGERPRINT_SCHEMA),
        tile_size=tile_size,
    )
    assert collect_multiset(result_df) == Counter(
        zip(ids, values, class_ids, link_counts)
    )


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(0, 256), (3, 8), (6, 256), (HAMMING_RADIUS, 64)]
)
def test_block_tables_find_exactly_the_pairs_within_the_radius(
    spark, radius, tile_size
):
    values = make_clustered_fingerprints()
    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
    ]
    result_df = near_fingerprints(
        make_dataframe(spark, list(enumerate([*values, None])), FINGERPRINT_SCHEMA),
        radius,
        tile_size,
    )
    assert collect_multiset(result_df) == Counter(
        pair for pair in pairs if pair[2] <= radius
    )


@pytest.mark.parametrize("radius", [3, HAMMING_RADIUS])
def test_classes_and_link_counts_include_duplicates(spark, no_broadcast, radius):
    values = make_clustered_fingerprints()
    ids = [None, 5, *range(2, len(values))]
    class_ids = brute_force_components(
        ids, lambda i, j: hamming_distance(values[i], values[j]) <= radius
    )
    link_counts = [
        sum(hamming_distance(value, other) <= radius for other in values) - 1
        for value in values
    ]
    result_df = fingerprint_classes(
        make_dataframe(spark, list(zip(ids, values)), FINGERPRINT_SCHEMA), radius
    )
    assert collect_multiset(result_df) == Counter(
        zip(ids, values, class_ids, link_counts)
    )


def test_search_reuses_one_shuffle_for_both_join_sides(
    spark, configured, monkeypatch, capsys
):
    plans = []

    def capture_plan_and_stage(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return stage(df)

    monkeypatch.setattr("tapewatch.llm.fingerprints.stage", capture_plan_and_stage)
    fingerprints_df = spark.range(1_000).select(F.xxhash64("id").alias("fingerprint"))
    with configured({"spark.sql.adaptive.enabled": "false"}):
        near_fingerprints(fingerprints_df)
    (search_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    assert re.findall(r"- (\w*Exchange)", search_plan) == ["Exchange", "ReusedExchange"]
    assert [plan for plan in plans if "Window" in plan] == [search_plan]
    (exists_plan,) = (plan for plan in plans if "exists(" in plan)
    assert (
        exists_plan.count("Generate explode(") == 1 and "ReusedExchange" in exists_plan
    )


@pytest.mark.parametrize("tile_size", [2, 1_024])
def test_null_fingerprints_have_no_links_and_duplicate_ids_count_separately(
    spark, tile_size
):
    non_null_rows = [
        (1, 0, 0),
        (1, 0, 0),
        (None, 1, 0),
        (2, 3, 1),
        (2, -1, 0),
        (3, 0, None),
    ]
    null_rows = [(doc_id, None, doc_id) for doc_id in range(4, 9)]
    df = make_dataframe(
        spark,
        non_null_rows + null_rows,
        FINGERPRINT_SCHEMA.append(pa.field("confirmation", pa.int64())),
    )
    expected = [
        (1, 0, 1, 3),
        (1, 0, 1, 3),
        (None, 1, 1, 3),
        (2, 3, 1, 3),
        (2, -1, 2, 0),
        (3, 0, 3, 0),
    ]
    expected += [(doc_id, None, None, None) for doc_id, _, _ in null_rows]
    assert collect_multiset(fingerprint_classes(df, tile_size=tile_size)) == Counter(
        expected
    )


def test_near_duplicates_share_a_class_and_unrelated_texts_do_not(spark):
    rng = random.Random(4)
    texts = [vocabulary(rng, 200) for _ in range(100)]
    # Replacing five words changes at most 25 of 196 five-word shingles, so Jaccard similarity stays above 0.75.
    texts += [replace_random_words(rng, text, 5) for text in texts]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    class_ids = dict(
        fingerprint_classes(simhash(docs_df, confirmed=True))
        .select("doc_id", "class_id")
        .collect()
    )
    assert all(
        class_id in (doc_id, doc_id - 100) for doc_id, class_id in class_ids.items()
    )
    assert sum(class_ids[doc_id + 100] == doc_id for doc_id in range(100)) >= 95


def test_link_requires_confirmation_fingerprints_within_radius(spark):
    rows = [
        (1, 0, 0),
        (2, 0, 1),
        (3, 2**HAMMING_RADIUS - 1, 2 * (2**HAMMING_RADIUS - 1)),
        (4, 0, -1),
    ]
    result_df = fingerprint_classes(
        make_dataframe(
            spark, rows, FINGERPRINT_SCHEMA.append(pa.field("confirmation", pa.int64()))
        )
    )
    assert collect_multiset(result_df, "doc_id", "class_id", "n_links") == Counter(
        [(1, 1, 2), (2, 1, 1), (3, 1, 1), (4, 4, 0)]
    )


def test_empty_input_returns_no_classes(spark):
    assert fingerprint_classes(simhash(documents(spark, []))).isEmpty()
