"""Detect near duplicates by Jaccard similarity of word shingles. Results are exact barring 64-bit hash collisions.

Identical shingle sets are deduplicated first. The distinct sets are then partitioned into neighbourhoods so that no
similar pair spans two of them, and these serve as the initial regions of a metric-space join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import binary_rows, rebatch_by_text_size
from tapewatch.llm.bloom_cascade import build_bloom_prefilter
from tapewatch.llm.columns import row_key, sanitise_text
from tapewatch.llm.metric_join import TASK_COST, metric_join
from tapewatch.llm.neighbourhoods import BLOCK_BYTES, HOT_FREQUENCY, find_neighbourhoods
from tapewatch.llm.shingles import build_shingle_sets
from tapewatch.llm.staging import stage, staged_result
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.lookup import join_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``width`` words is a single
    shingle. A null or blank text has an empty set and matches nothing. ``task_cost`` and ``hot_frequency`` only control
    how the work is partitioned and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    task_cost: int = TASK_COST
    hot_frequency: int = HOT_FREQUENCY

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percent above 0 and at most 100"
            )


def jaccard_join(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    spanning: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the membership and similarity edges of the distinct shingle sets in ``docs`` (``doc_id``, ``text``).

    The first DataFrame has each row's ``doc_id``, ``row_key``, ``n_shingles`` and set ``key``. The second has every
    matching pair of keys, with ``left < right``. With ``spanning``, it only has enough pairs to preserve the connected
    components.
    """
    width = likeness.width
    texts = docs.select(F.col("doc_id").cast("long"), row_key(), sanitise_text())
    members, regions = find_neighbourhoods(
        texts, width, likeness.percent, likeness.hot_frequency
    )
    # Most documents have no neighbourhood, so use a Bloom filter to drop them before the join's shuffle.
    prefilter = build_bloom_prefilter(regions.select("row_key"))

    def shingle_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.take(prefilter(batch["row_key"].to_numpy())) for batch in batches
        )
        for block in rebatch_by_text_size(filtered_batches, BLOCK_BYTES):
            yield block.select(["row_key"]).append_column(
                "shingles", binary_rows(*build_shingle_sets(block["text"], width))
            )

    sets = texts.select("row_key", "text").mapInArrow(
        shingle_candidates, "row_key bigint, shingles binary"
    )
    return members, metric_join(
        sets.join(regions, "row_key"), likeness.percent, spanning, likeness.task_cost
    )


def jaccard_components(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Texts are never truncated, and the similarity threshold is inclusive. Rows with a null or duplicate id are treated
    as regular documents; a component containing only null ids has a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    return _with_representatives(docs, likeness).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component, with all its columns.

    Null or blank texts match nothing and are kept, but rows with the same id and text are always deduplicated.
    """
    assignments = _with_representatives(docs, likeness)
    row_counts = assignments.groupBy(
        "row_key", (F.col("row_key") == F.col("leader.row_key")).alias("leads")
    ).count()
    # Join only the duplicate keys to the texts, and run dropDuplicates only on repeated representatives.
    duplicate_keys = stage(
        row_counts.filter(~F.col("leads") | (F.col("count") > 1)).drop("count")
    )
    repeated_representatives = stage(duplicate_keys.filter("leads"))
    rows = docs.select(F.struct("*").alias("document"), row_key())
    deduplicated = join_lookup(
        rows, duplicate_keys, ["row_key"], "left_anti", keys_like=assignments
    )
    if not repeated_representatives.isEmpty():
        repeated_rows = join_lookup(
            rows,
            repeated_representatives,
            ["row_key"],
            "left_semi",
            keys_like=assignments,
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["row_key"])
        )
    return deduplicated.select("document.*")


@staged_result
def _with_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    members, edges = jaccard_join(docs, likeness, spanning=True)
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_null"), "doc_id", "row_key")
    sets = (
        members.filter(F.col("n_shingles") > 0)
        .groupBy("key")
        .agg(F.min(sort_key).alias("first"))
    )
    components = find_connected_components(edges).select(
        F.col("node").alias("key"), "least_node"
    )
    component_id = F.coalesce("least_node", "key").alias("group")
    sets = stage(
        sets.join(components, "key", "left").select("key", "first", component_id)
    )
    representatives = stage(sets.groupBy("group").agg(F.min("first").alias("leader")))
    assignments = join_lookup(
        members,
        join_lookup(sets, representatives, ["group"]).select("key", "leader"),
        ["key"],
        "left",
    )
    return assignments.select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.coalesce("leader", sort_key).alias("leader"),
    )
