"""Exact membership tests over a known key universe, using a Bloom filter cascade (Larisch et al., S&P 2017).

The first level stores the members. The second stores the first level's false positives within the universe, the third
stores the members that are false positives of the second, and so on until a level has none. A key is a member if it
passes an odd number of consecutive levels. The cascade uses a few bits per member, regardless of key length.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    list_array,
    to_ragged_array,
    run_offsets,
    splitmix64_finalise,
)
from tapewatch.llm.staging import stage
from tapewatch.sinks.scratch import scratch_scope

MAX_BYTES = 256 * 2**20

# This minimum size has negligible cost and terminates the cascade once a level has only a few hundred keys.
MIN_LEVEL_BYTES = 2**10
MAX_PROBES = 24
PREFILTER_BITS_PER_KEY = 10


class BloomCascade:
    """Tests membership without a join. Results are undefined for keys outside the universe."""

    def __init__(self, levels: Sequence[Broadcast]):
        self.levels = list(levels)

    def holds(self, keys: Column) -> Column:
        """Map an array of non-null strings to an array of membership flags."""
        levels = self.levels

        @F.arrow_udf("array<boolean>")
        def probe(hash1_lists: pa.Array, hash2_lists: pa.Array) -> pa.Array:
            (hash1, offsets), (hash2, _) = to_ragged_array(
                hash1_lists
            ), to_ragged_array(hash2_lists)
            is_member = np.zeros(len(hash1), bool)
            candidates = np.arange(len(hash1))
            for level in levels:
                candidates = candidates[
                    _probe_level(level.value, hash1[candidates], hash2[candidates])
                ]
                is_member[candidates] ^= True
            return list_array(is_member, offsets)

        return probe(F.transform(keys, _first_hash), F.transform(keys, _second_hash))


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    max_bytes: int = MAX_BYTES,
    min_level_bytes: int = MIN_LEVEL_BYTES,
) -> BloomCascade:
    """Build a cascade for the strings ``members_df.key`` within ``universe_df.key``. Both may contain duplicates.

    The universe is counted and then filtered by the first level, but never shuffled. Levels are broadcast, so a total
    size above ``max_bytes`` raises ``ValueError``; the default fits about 100 million members.
    """

    def hash_keys(keys_df: DataFrame) -> DataFrame:
        return keys_df.select(
            _first_hash(F.col("key")).alias("first"),
            _second_hash(F.col("key")).alias("second"),
        )

    levels = []
    with scratch_scope():
        included_df, excluded_df = stage(hash_keys(members_df).distinct()), hash_keys(
            universe_df
        )
        n_included, n_excluded = included_df.count(), excluded_df.count()
        while n_included:
            # This false positive rate minimises the total size of the cascade.
            fp_rate = min(0.5, n_included / (math.sqrt(2) * max(n_excluded, 1)))
            n_words = math.ceil(
                max(
                    -n_included * math.log(fp_rate) / math.log(2) ** 2 / 64,
                    min_level_bytes / 8,
                )
            )
            max_bytes -= 8 * n_words
            if max_bytes < 0:
                raise ValueError(
                    "the cascade would be too large to broadcast; split the list or raise max_bytes"
                )
            levels.append(_build_level(included_df, len(levels), n_included, n_words))
            false_positives_df = (
                _filter_by_level(excluded_df, levels[-1])
                .distinct()
                .join(included_df, ["first", "second"], "left_anti")
            )
            included_df, excluded_df = stage(false_positives_df), included_df
            n_included, n_excluded = included_df.count(), n_included
    return BloomCascade(levels)


def build_bloom_prefilter(
    keys_df: DataFrame, max_bytes: int = MAX_BYTES
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a single Bloom filter from one column of 64-bit join keys, to prefilter a table before a join.

    The returned function runs on executors and gives the indices of the values that may match a key. The filter is
    capped at ``max_bytes``; additional keys only increase the false positive rate.
    """
    n_keys = max(keys_df.count(), 1)
    n_words = min(-(-n_keys * PREFILTER_BITS_PER_KEY // 64), max_bytes // 8)
    level = _build_level(
        keys_df.toDF("first").withColumn("second", F.col("first")), 0, n_keys, n_words
    )
    return lambda values: _probe_level(level.value, values, values)


def _first_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(1), key)


def _second_hash(key: Column) -> Column:
    return F.xxhash64(F.lit(2), key)


def _locate_probe_bit(
    hash1: np.ndarray, hash2: np.ndarray, depth: int, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for the given probe."""
    probe_hash = splitmix64_finalise(
        splitmix64_finalise(hash1.view(np.uint64) + (depth * MAX_PROBES + probe))
        ^ hash2.view(np.uint64)
    )
    return ((probe_hash >> 6) % n_words).astype(np.int64), np.uint64(1) << (
        probe_hash & 63
    )


def _probe_level(
    level: tuple[int, int, np.ndarray], hash1: np.ndarray, hash2: np.ndarray
) -> np.ndarray:
    """Return the indices of the keys that pass this level's Bloom filter."""
    depth, n_probes, words = level
    candidates = np.arange(len(hash1))
    for probe in range(n_probes):
        word_index, mask = _locate_probe_bit(
            hash1[candidates], hash2[candidates], depth, probe, len(words)
        )
        candidates = candidates[words[word_index] & mask != 0]
    return candidates


def _build_level(
    keys_df: DataFrame, depth: int, n_keys: int, n_words: int
) -> Broadcast:
    n_probes = min(MAX_PROBES, max(1, round(64 * n_words / n_keys * math.log(2))))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash1, hash2 = batch["first"].to_numpy(), batch["second"].to_numpy()
            word_index, mask = map(
                np.concatenate,
                zip(
                    *[
                        _locate_probe_bit(hash1, hash2, depth, probe, n_words)
                        for probe in range(n_probes)
                    ]
                ),
            )
            order = np.argsort(word_index)
            starts = run_offsets(word_index[order])[:-1]
            bits = np.bitwise_or.reduceat(mask[order], starts).view(np.int64)
            yield pa.record_batch({"word": word_index[order[starts]], "bits": bits})

    partial_bits_df = keys_df.mapInArrow(set_bits, "word bigint, bits bigint")
    merged_bits = (
        partial_bits_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.uint64)
    words[merged_bits["word"].to_numpy()] = (
        merged_bits["bits"].to_numpy().view(np.uint64)
    )
    return keys_df.sparkSession.sparkContext.broadcast((depth, n_probes, words))


def _filter_by_level(keys_df: DataFrame, level: Broadcast) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                _probe_level(
                    level.value, batch["first"].to_numpy(), batch["second"].to_numpy()
                )
            )

    return keys_df.mapInArrow(filter_batches, "first bigint, second bigint")
