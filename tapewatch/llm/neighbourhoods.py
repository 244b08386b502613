"""Partition a corpus's shingle sets into neighbourhoods so that no Jaccard-similar pair spans two of them.

Nearly all document pairs are at distance 1, so pivots sampled from the whole corpus would not separate them. This step
applies prefix filtering first, which loses no matches. With all shingles in one global order, rarest first, two sets of
similarity ``t`` must share one of the first ``n - ceil(t * n) + 1`` shingles of each (Chaudhuri et al., ICDE 2006). A
neighbourhood is a connected component of sets that share prefix shingles. Most sets have only unique shingles in their
prefix and belong to no neighbourhood.

Shingles are counted by signature, the leading bits of their hash. A collision can only enlarge a neighbourhood.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    binary_rows,
    from_binary_rows,
    group_by_bucket,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    rebatch_by_text_size,
)
from tapewatch.llm.shingles import Sets, build_shingle_sets
from tapewatch.llm.staging import bucket_count, stage
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.lookup import join_lookup

BLOCK_BYTES = 6 * 2**20
INPUT_BYTES_PER_BUCKET = 8 * 2**20

# Shingles with roughly this document frequency or higher would skew their buckets. They are detected by sampling and
# ranked last without an exact count. This only affects the shingle order, and any order finds all matches.
HOT_FREQUENCY = 2**14
HOT_SAMPLE_HITS = 16
MAX_HOT = 2**21

# A shingle's rank has its frequency level in the high bits and its signature in the low bits.
SIGNATURE_BITS = 52
HOT_LEVEL = 1024

PACKET_COLUMNS = ["bucket", "owners", "items"]
PACKET_SCHEMA = "bucket int, owners binary, items binary"
PROFILE_SCHEMA = "doc_id long, row_key long, key long, n_shingles long, surplus long, hot_prefix array<long>"


@dataclass(frozen=True)
class _SignatureScheme:
    """Converts texts to shingle signatures, each a ``bucket_bits``-bit bucket id followed by a 32-bit suffix."""

    width: int
    percent: int
    bucket_bits: int
    hot: Broadcast | None = None

    def signatures(self, sets: Sets) -> Sets:
        return Sets(sets.values >> (32 - self.bucket_bits), sets.offsets).distinct()

    def cold_and_hot(self, sets: Sets) -> tuple[Sets, Sets]:
        """Return the cold signatures, which need an exact count, and the ranks of the hot signatures."""
        signatures, (hot_signatures, hot_ranks) = self.signatures(sets), self.hot.value
        indices = np.searchsorted(hot_signatures, signatures.values)
        is_hot = (
            np.append(hot_signatures, np.uint64(2**SIGNATURE_BITS))[indices]
            == signatures.values
        )
        cold = signatures.without(is_hot)
        return cold, Sets(hot_ranks[indices[is_hot]], signatures.offsets - cold.offsets)

    def sampled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            signatures = self.signatures(build_shingle_sets(block["text"], self.width))
            yield pa.record_batch({"signature": signatures.values.view(np.int64)})

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            sets = build_shingle_sets(block["text"], self.width)
            cold, hot = self.cold_and_hot(sets)
            # Prefix length minus the number of cold shingles; usually negative.
            surplus = sets.sizes * (100 - self.percent) // 100 + 1 - cold.sizes
            hot_prefix_sizes = surplus.clip(0, hot.sizes)
            sorted_ranks = hot.values[
                np.lexsort((hot.values, offsets_to_row_indices(hot.offsets)))
            ]
            hot_prefix = list_array(
                sorted_ranks[concat_ranges(hot.offsets[:-1], hot_prefix_sizes)],
                lengths_to_offsets(hot_prefix_sizes),
            )
            columns = {
                "key": sets.keys(),
                "n_shingles": sets.sizes,
                "surplus": surplus,
                "hot_prefix": hot_prefix,
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "row_key": block["row_key"], **columns}
            )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield postings packed into one row per block and bucket, which is much cheaper than one row per shingle."""
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            sets = build_shingle_sets(block["text"], self.width)
            keys, first_indices = np.unique(sets.keys(), return_index=True)
            cold, _ = self.cold_and_hot(sets.take(first_indices))
            order, buckets, offsets = group_by_bucket(cold.values >> 32)
            set_keys = np.repeat(keys, cold.sizes)[order]
            suffixes = cold.values.astype(np.uint32)[order]
            yield pa.record_batch(
                [
                    buckets,
                    binary_rows(set_keys, offsets),
                    binary_rows(suffixes, offsets),
                ],
                PACKET_COLUMNS,
            )

    def shared(self, packets: pa.Table) -> pa.Table:
        """Count a bucket's signatures and return the ranks of those in two or more sets, rebucketed by set key."""
        set_keys, suffixes = _unpack_packets(packets, np.uint32)
        by_suffix = np.sort(
            suffixes.astype(np.uint64) << 32 | np.arange(len(suffixes), dtype=np.uint64)
        )
        run_lengths = np.diff(run_offsets(by_suffix >> 32))
        repeated = by_suffix[np.repeat(run_lengths > 1, run_lengths)].astype(np.uint32)
        repeated = repeated[np.lexsort((set_keys[repeated], suffixes[repeated]))]
        repeated = repeated[run_offsets(suffixes[repeated], set_keys[repeated])[:-1]]
        run_lengths = np.diff(run_offsets(suffixes[repeated]))
        frequency = np.repeat(run_lengths, run_lengths)
        repeated = repeated[frequency > 1]
        level = np.minimum(frequency[frequency > 1], HOT_LEVEL - 1)
        ranks = (
            level << SIGNATURE_BITS
            | packets["bucket"][0].as_py() << 32
            | suffixes[repeated]
        )
        order, buckets, offsets = group_by_bucket(
            set_keys[repeated] % 2**self.bucket_bits
        )
        columns = [
            buckets,
            binary_rows(set_keys[repeated][order], offsets),
            binary_rows(ranks[order], offsets),
        ]
        return pa.table(columns, PACKET_COLUMNS)


def find_neighbourhoods(
    texts: DataFrame, width: int, percent: int, hot_frequency: int = HOT_FREQUENCY
) -> tuple[DataFrame, DataFrame]:
    """Return the set membership and neighbourhood assignments for ``texts`` (``doc_id``, ``row_key``, ``text``).

    The first DataFrame has each row's ``doc_id``, ``row_key``, ``n_shingles`` and set ``key``. The second has one row
    per distinct set that may match another: its ``key``, its neighbourhood as ``region``, and a representative
    ``row_key``.
    """
    bucket_bits = (bucket_count(texts, INPUT_BYTES_PER_BUCKET) - 1).bit_length()
    scheme = _SignatureScheme(
        width,
        percent,
        bucket_bits,
        _broadcast_hot_shingles(
            texts, _SignatureScheme(width, percent, bucket_bits), hot_frequency
        ),
    )
    profiles = stage(
        texts.mapInArrow(lambda batches: scheme.profiles(batches), PROFILE_SCHEMA)
    )
    distinct_sets = profiles.filter(F.col("n_shingles") > 0).groupBy(
        "key", "surplus", "hot_prefix"
    )
    distinct_sets = stage(distinct_sets.agg(F.min("row_key").alias("row_key")))

    postings = texts.select("text").mapInArrow(
        lambda batches: scheme.postings(batches), PACKET_SCHEMA
    )
    shared = postings.groupBy("bucket").applyInArrow(
        lambda packets: scheme.shared(packets), PACKET_SCHEMA
    )
    sets = distinct_sets.select(
        F.pmod("key", 2**bucket_bits).cast("int").alias("bucket"), "key", "surplus"
    )
    by_bucket = shared.groupBy("bucket").cogroup(sets.groupBy("bucket"))
    cold_prefixes = by_bucket.applyInArrow(
        _select_prefix_shingles, "key bigint, rank bigint"
    )
    prefixes = stage(
        cold_prefixes.union(distinct_sets.select("key", F.explode("hot_prefix")))
    )

    # Connect sets that share a shingle to the one with the smallest key. A star graph avoids generating all pairs.
    centres = prefixes.groupBy("rank").agg(
        F.min("key").alias("centre"), F.count("*").alias("sets")
    )
    star_edges = join_lookup(
        prefixes, stage(centres.filter(F.col("sets") > 1).drop("sets")), ["rank"]
    )
    components = find_connected_components(
        star_edges.filter(F.col("key") != F.col("centre"))
        .select("key", "centre")
        .distinct()
    )
    regions = components.select(
        F.col("node").alias("key"), F.col("least_node").alias("region")
    )
    return profiles.drop("surplus", "hot_prefix"), stage(
        regions.join(distinct_sets.select("key", "row_key"), "key")
    )


def _broadcast_hot_shingles(
    texts: DataFrame, scheme: _SignatureScheme, hot_frequency: int
) -> Broadcast:
    """Broadcast the signatures (ascending) and ranks of the hot shingles, limited to the ``MAX_HOT`` most frequent."""
    sample_modulus = max(1, hot_frequency // HOT_SAMPLE_HITS)
    sample = texts.filter(F.pmod("row_key", sample_modulus) == 0).select("text")
    sampled_signatures = sample.mapInArrow(
        lambda batches: scheme.sampled(batches), "signature bigint"
    )
    hot = stage(
        sampled_signatures.groupBy("signature")
        .count()
        .filter(F.col("count") * sample_modulus >= hot_frequency)
    )
    if hot.count() > MAX_HOT:
        hot = hot.orderBy(F.desc("count"), "signature").limit(MAX_HOT)
    signatures, counts = (
        np.asarray(column) for column in hot.toArrow().sort_by("signature").columns
    )
    levels = HOT_LEVEL + (8 * np.log2(counts)).astype(np.int64)
    return texts.sparkSession.sparkContext.broadcast(
        (signatures.view(np.uint64), levels << SIGNATURE_BITS | signatures)
    )


def _unpack_packets(
    packets: pa.Table, item_type: type
) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary_rows(packets["owners"], np.int64)[0],
        from_binary_rows(packets["items"], item_type)[0],
    )


def _select_prefix_shingles(packets: pa.Table, sets: pa.Table) -> pa.Table:
    """Return the shared shingles in each set's prefix. Unique shingles sort first and count towards its length."""
    set_keys, ranks = _unpack_packets(packets, np.int64)
    order = np.lexsort((ranks, set_keys))
    sets = sets.sort_by("key")
    offsets = run_offsets(set_keys[order])
    surplus = np.asarray(sets["surplus"])[
        np.searchsorted(np.asarray(sets["key"]), set_keys[order[offsets[:-1]]])
    ]
    n_shared = np.diff(offsets)
    prefix_indices = order[
        concat_ranges(offsets[:-1], (n_shared + surplus).clip(0, n_shared))
    ]
    return pa.table({"key": set_keys[prefix_indices], "rank": ranks[prefix_indices]})
