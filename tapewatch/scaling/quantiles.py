"""Approximate quantiles for choosing range boundaries and detecting hot keys."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from tapewatch.scaling.sizes import estimate_size_bytes

SLICES_PER_TASK = 4
MIN_SLICES, MAX_SLICES = 32, 16_384
MIN_SLICE_BYTES = 2**16

# Sample on the order of a hundred rows per slice. Sizes can be overestimated, so the fraction has a lower bound.
SAMPLE_BYTES_PER_SLICE = 2**13
MIN_SAMPLE_FRACTION = 0.001


def estimate_slice_count(df: DataFrame) -> int:
    """Estimate how many equal slices ``df`` needs for each to be tiny or well below the size of a shuffle partition."""
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(
        MIN_SLICES,
        min(
            SLICES_PER_TASK * num_tasks,
            estimate_size_bytes(df) // MIN_SLICE_BYTES,
            MAX_SLICES,
        ),
    )


def sample_for_boundaries(df: DataFrame, num_slices: int) -> DataFrame:
    """Sample enough rows to estimate slice boundaries. Boundaries affect only load balancing, never results."""
    fraction = max(
        num_slices * SAMPLE_BYTES_PER_SLICE / max(estimate_size_bytes(df), 1),
        MIN_SAMPLE_FRACTION,
    )
    return df if fraction >= 1 else df.sample(fraction, seed=0)


def compute_slice_boundaries(df: DataFrame, num_slices: int) -> list[list[float]]:
    """Compute the boundaries of roughly equal slices for every column in one pass. All columns must be numeric."""
    probabilities = [index / num_slices for index in range(1, num_slices)]
    return sample_for_boundaries(df, num_slices).approxQuantile(
        df.columns, probabilities, min(0.01, 0.25 / num_slices)
    )


def find_heavy_hitters(bounds: Sequence[float]) -> list[float]:
    """Return the repeated boundary values, which include any value frequent enough to fill three slices."""
    return sorted(
        {bound for bound, next_bound in pairwise(bounds) if bound == next_bound}
    )


def with_slice(
    df: DataFrame, input_col: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add each row's slice index, which increases with ``input_col``. Slices include their lower boundary."""
    splits = sorted({bound for bound in bounds if math.isfinite(bound)}) or [0.0]
    sliced = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=input_col, outputCol=output_col
    ).transform(df)
    return sliced.withColumn(output_col, sliced[output_col].cast("long"))
