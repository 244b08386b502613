"""Check that the skew-resistant operators match naive implementations and spread hot keys across tasks."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewatch.functions.folds import MAX, MIN, SUM
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.cosine import find_similar_pairs
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import with_preceding_aggregates
from tapewatch.scaling.set_overlap import find_overlapping_sets, build_token_sets
from tapewatch.scaling.signatures import self_join_on_signature
from tests.compare import assert_same_rows, collect_sorted

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, configured, no_broadcast):
    """A DataFrame with half its rows on key 0. AQE is disabled so Spark does not coalesce or split partitions."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 501).alias("key")
    with configured({"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(0, NUM_ROWS, 1, 32).select(
            "id", key, (F.xxhash64("id") % 1000).alias("value")
        )


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for (size,) in collect_sorted(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


def test_latest_by_key_returns_whole_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, None), (1, 1, 5.0)], "key int, id int, value double"
    )
    assert collect_sorted(get_latest_by_key(df, ["key"], ["id"])) == [(1, 2, None)]
    assert collect_sorted(
        get_latest_by_key(
            df.withColumn("value", F.col("value").cast("string")), ["key"], ["id"]
        )
    ) == [(1, 2, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 400, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_preceding_aggregates_match_naive_window(skewed):
    aggregations = {"least": MIN, "most": MAX, "total": SUM}
    values_df = skewed.withColumns(
        {name: F.when(F.col("id") % 7 > 0, F.col("value")) for name in aggregations}
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    naive_df = values_df.withColumns(
        {
            f"earlier_{name}": agg.aggregate(name).over(preceding_window)
            for name, agg in aggregations.items()
        }
    )
    chunked_df = with_preceding_aggregates(values_df, ["key"], "id", aggregations)
    assert collect_sorted(chunked_df, *naive_df.columns) == collect_sorted(naive_df)
    assert max_partition_fraction(chunked_df.filter("earlier_most is not null")) < 0.3
    assert max_partition_fraction(naive_df.filter("earlier_most is not null")) > 0.5


def test_tiebreaker_spreads_tied_rows_across_partitions(skewed):
    event_time = F.when(F.col("id").between(1000, NUM_ROWS - 1000), 1000).otherwise(
        F.col("id")
    )
    events_df = skewed.withColumns(
        {"instant": event_time, "mark": F.when(F.col("id") % 400 == 0, F.col("id"))}
    )
    tiebreaker = F.when(F.col("mark").isNotNull(), 0).otherwise(1 + F.col("id") % 31)
    chunked_df = with_preceding_aggregates(
        events_df, ["key"], "instant", {"mark": MAX}, tiebreaker
    ).filter("mark is null")
    naive_df = events_df.withColumn(
        "earlier_mark", F.max("mark").over(Window.partitionBy("key").orderBy("instant"))
    )
    assert collect_sorted(chunked_df, "id", "earlier_mark") == collect_sorted(
        naive_df.filter("mark is null"), "id", "earlier_mark"
    )
    assert max_partition_fraction(chunked_df.filter("earlier_mark is not null")) < 0.4


def test_tiled_self_join_on_hot_signature_emits_each_pair_once(spark):
    signatures_df = spark.range(40).select(
        (F.col("id") < 35).cast("long").alias("signature"), F.col("id").alias("item")
    )
    matches_df = self_join_on_signature(
        signatures_df,
        lambda a, b: a["item"] < b["item"],
        F.col("item") % 2 == 0,
        tile_rows=6,
    )
    expected = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if (a < 35) == (b < 35) and a % 2 == 0
    ]
    assert collect_sorted(matches_df, "a.item", "b.item") == expected


@pytest.mark.parametrize(
    ("min_shared", "min_overlap"), [(6, 0.5), (2, 0.2), (3, 0.9), (4, 1.0)]
)
def test_overlapping_sets_match_brute_force_jaccard(spark, min_shared, min_overlap):
    rng = random.Random(min_shared)
    sets = []
    for size in [2, 4, 6, 7, 9, 12, 13, 18, 24, 25, 40, 49, 70] * 2:
        base = rng.sample(range(-40, 60), size)
        for fraction in (1, 1, 0.9, 0.75, 0.5, 0.5):
            extra = rng.sample(range(-40, 60), rng.choice([0, 0, 1, size // 4]))
            sets.append({*rng.sample(base, round(fraction * size)), *extra})
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= min_shared and len(a & b) / len(a | b) >= min_overlap
    ]
    members = [(item, token) for item, tokens in enumerate(sets) for token in tokens]
    sets_df = build_token_sets(
        spark.createDataFrame(members, "item int, token int"), min_shared
    )
    assert expected
    assert_same_rows(
        collect_sorted(find_overlapping_sets(sets_df, min_shared, min_overlap)),
        expected,
    )


@pytest.mark.parametrize("size", [9, 90])
def test_bitmap_collisions_are_resolved_by_comparing_tokens(spark, size):
    starts = {"first": 0, "at_the_limit": size // 3, "just_beyond": -(size // 3) - 1}
    members = [
        (item, 1_024 * (start + offset))
        for item, start in starts.items()
        for offset in range(size)
    ]
    sets_df = build_token_sets(
        spark.createDataFrame(members, "item string, token int"), 2
    )
    assert_same_rows(
        collect_sorted(find_overlapping_sets(sets_df, 2, 0.5)),
        [("at_the_limit", "first", 2 * size // 3, 0.5)],
    )


def test_finds_pairs_just_above_cosine_threshold(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(
        rng.standard_normal((100, 80)), 3, axis=0
    ) + 0.32 * rng.standard_normal((300, 80))
    vectors[np.abs(vectors) < 0.1] = 0
    entries = [
        (int(item), int(axis) - 40, float(vectors[item, axis]))
        for item, axis in zip(*vectors.nonzero())
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)

    entries_df = spark.createDataFrame(
        [*entries, (999, 0, 0.0)], "item int, axis int, weight double"
    )
    pairs = collect_sorted(find_similar_pairs(entries_df, 0.9))
    assert all(
        similarity >= 0.9 and similarity == pytest.approx(cosines[a, b])
        for a, b, similarity in pairs
    )
    assert len(set(pairs)) == len(pairs) >= 0.97 * (cosines >= 0.9).sum() > 100


def test_chain_star_and_isolated_node_form_three_components(spark):
    chain = random.Random(5).sample(range(1000, 1600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(1, 400)],
        (0, 0),
        (500, 1),
    ]
    expected = [
        (0, 0, 1),
        *[(node, 1, 400) for node in [*range(1, 400), 500]],
        *[(node, 1000, 600) for node in chain],
    ]
    assert collect_sorted(
        find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sorted(expected)
