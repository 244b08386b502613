"""Approximate cosine similarity search over sparse vectors using random-hyperplane LSH (Charikar, STOC 2002).

Each vector is hashed to one sign bit per hyperplane, and bands of these bits serve as join signatures. As the vector
count grows, bands get wider to limit false positives and more numerous to maintain recall. Candidates are prefiltered
by Hamming distance on a short fingerprint inside the join, then verified against the full vectors.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.evaluation import prevent_filter_pushdown
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.signatures import self_join_on_signature
from tapewatch.sinks.scratch import materialize

NUM_HYPERPLANES = 2048
PREFILTER_WORDS = 4
PROJECTION_BATCH_SIZE = 512
MIN_BAND_BITS, MAX_BAND_BITS = 12, 30


def choose_lsh_params(
    vector_count: int, min_cosine: float, recall: float
) -> tuple[int, int]:
    """Return the band count and bits per band so that a pair at ``min_cosine`` collides with probability ``recall``."""
    band_bits = min(max(vector_count.bit_length() + 2, MIN_BAND_BITS), MAX_BAND_BITS)
    band_collision_prob = (1 - math.acos(min_cosine) / math.pi) ** band_bits
    return math.ceil(math.log1p(-recall) / math.log1p(-band_collision_prob)), band_bits


def find_similar_pairs(
    entries: DataFrame, min_cosine: float, min_entries: int = 1, recall: float = 0.995
) -> DataFrame:
    """Find item pairs with an exact cosine ``similarity`` of at least ``min_cosine``.

    The search may miss a few pairs but returns no false positives.

    ``entries`` holds (item, integer axis, weight) rows; missing axes have weight 0. Each vector must fit in one row,
    as it does when axes are calendar days. Zero vectors and those with fewer than ``min_entries`` entries are excluded.
    """
    if not 0 < min_cosine < 1 or not 0 < recall < 1:
        raise ValueError("the least cosine and the recall must lie between 0 and 1")
    vectors = materialize(
        _build_vectors(entries.toDF("item", "axis", "weight"), min_entries)
    )
    candidates = materialize(_find_candidate_pairs(vectors, min_cosine, recall))
    return _with_similarity(candidates, vectors).where(
        F.col("similarity") >= min_cosine
    )


def _build_vectors(entries: DataFrame, min_entries: int) -> DataFrame:
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    sorted_entries = F.sort_array(F.collect_list(F.struct("axis", "weight")))
    vectors = entries.groupBy("item").agg(
        sorted_entries.alias("entry"), norm.alias("norm")
    )
    is_valid = (
        (F.size("entry") >= min_entries)
        & (F.col("norm") > 0)
        & (F.col("norm") < math.inf)
    )
    return vectors.where(is_valid).select("item", "norm", "entry.axis", "entry.weight")


def _find_candidate_pairs(
    vectors: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    sketch = _make_sketch_fn(*choose_lsh_params(vectors.count(), min_cosine, recall))
    sketches = materialize(
        vectors.select("item", sketch("axis", "weight").alias("sketch")).select(
            "item", "sketch.*"
        )
    )
    bands = sketches.select("*", F.posexplode("bands").alias("band", "signature"))
    signatures = bands.select(
        "signature",
        "item",
        "screen",
        F.get("bands", F.col("band") - 1).alias("previous"),
    )

    def is_candidate(a: Column, b: Column) -> Column:
        # Identical vectors collide in every band. Skip pairs that already collided in the previous band.
        is_new = a["previous"].isNull() | (a["previous"] != b["previous"])
        return (
            (a["item"] < b["item"])
            & is_new
            & _passes_prefilter(a["screen"], b["screen"], min_cosine)
        )

    matches = self_join_on_signature(signatures, is_candidate)
    return matches.select(
        F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")
    ).distinct()


def _with_similarity(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    def flatten_batch(
        axes: pa.Array, weights: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flatten a batch of vectors into sorted, packed (row, axis) keys and their weights."""
        row_indices = np.repeat(np.arange(len(axes)), axes.value_lengths().to_numpy())
        return (
            row_indices << 32
        ) + 2**31 + axes.flatten().to_numpy(), weights.flatten().to_numpy()

    @F.arrow_udf("double")
    def dot_products(
        axes_a: pa.Array, weights_a: pa.Array, axes_b: pa.Array, weights_b: pa.Array
    ) -> pa.Array:
        (keys_a, values_a), (keys_b, values_b) = flatten_batch(
            axes_a, weights_a
        ), flatten_batch(axes_b, weights_b)
        indices_b = np.searchsorted(keys_b[:-1], keys_a)
        products = values_a * values_b[indices_b] * (keys_b[indices_b] == keys_a)
        return pa.array(np.bincount(keys_a >> 32, products, len(axes_a)), pa.float64())

    pairs = candidates
    for side in "ab":
        side_vectors = vectors.toDF(*[f"{name}_{side}" for name in vectors.columns])
        pairs = join_lookup(pairs, side_vectors, [f"item_{side}"], keys_like=candidates)
    similarity = dot_products("axis_a", "weight_a", "axis_b", "weight_b") / (
        F.col("norm_a") * F.col("norm_b")
    )
    return pairs.select(
        "item_a", "item_b", prevent_filter_pushdown(similarity).alias("similarity")
    )


def _passes_prefilter(a: Column, b: Column, min_cosine: float) -> Column:
    """Check that the Hamming distance is at most four standard deviations above its mean at ``min_cosine``."""
    num_bits = 64 * PREFILTER_WORDS
    mismatch_prob = math.acos(min_cosine) / math.pi
    distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(PREFILTER_WORDS)
    )
    return distance <= num_bits * mismatch_prob + 4 * math.sqrt(
        num_bits * mismatch_prob * (1 - mismatch_prob)
    )


def _make_sketch_fn(num_bands: int, band_bits: int) -> Callable[[str, str], Column]:
    """Build a pandas UDF that computes a vector's LSH keys (``bands``) and prefilter fingerprint (``screen``).

    Hyperplane coordinates are seeded per axis, so all tasks generate the same values without broadcasting a matrix.
    """
    rng = np.random.default_rng(0)
    band_planes = np.stack(
        [
            rng.choice(NUM_HYPERPLANES, band_bits, replace=False)
            for _ in range(num_bands)
        ],
        axis=1,
    )

    def compute_sign_bits(
        axes: list[np.ndarray], weights: list[np.ndarray]
    ) -> np.ndarray:
        unique_axes = np.unique(np.concatenate(axes))
        generators = [
            np.random.default_rng([1, seed]) for seed in unique_axes.astype(np.uint32)
        ]
        planes = np.stack(
            [
                generator.standard_normal(NUM_HYPERPLANES, np.float32)
                for generator in generators
            ]
        )
        sign_bits = []
        for batch_start in range(0, len(axes), PROJECTION_BATCH_SIZE):
            dense = np.zeros(
                (min(PROJECTION_BATCH_SIZE, len(axes) - batch_start), len(unique_axes)),
                np.float32,
            )
            for row_index, vector in enumerate(dense, start=batch_start):
                vector[np.searchsorted(unique_axes, axes[row_index])] = weights[
                    row_index
                ]
            sign_bits.append(dense @ planes > 0)
        return np.concatenate(sign_bits)

    @F.pandas_udf("bands array<bigint>, screen array<bigint>")
    def compute_sketch(axes: pd.Series, weights: pd.Series) -> pd.DataFrame:
        sign_bits = compute_sign_bits(axes.to_list(), weights.to_list())
        # Each key packs the band index followed by the band's sign bits.
        band_keys = np.tile(np.arange(num_bands, dtype=np.int64), (len(sign_bits), 1))
        for plane_indices in band_planes:
            band_keys = 2 * band_keys + sign_bits[:, plane_indices]
        fingerprints = np.packbits(sign_bits[:, : 64 * PREFILTER_WORDS], axis=1).view(
            np.int64
        )
        return pd.DataFrame({"bands": list(band_keys), "screen": list(fingerprints)})

    return compute_sketch
