"""Many-to-one join between a large, skewed table and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.scaling.quantiles import (
    compute_slice_boundaries,
    find_heavy_hitters,
    estimate_slice_count,
)
from tapewatch.scaling.sizes import fits_broadcast

# Hot keys can't be detected up front in a stream, so every key is salted across this many buckets.
STREAM_SALT_BUCKETS = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a ``lookup`` table with at most one row per join key.

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise, hot keys (those exceeding one
    task's share of ``df``) are salted, and only their lookup rows are replicated. Detecting hot keys requires a pass
    over ``df``. If that is expensive, pass a cheaper DataFrame with a similar key distribution as ``keys_like``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    if df.isStreaming:
        num_salts = STREAM_SALT_BUCKETS
        is_hot = F.lit(True)
    else:
        profile_df = df if keys_like is None else keys_like
        num_salts = estimate_slice_count(profile_df)
        (hash_bounds,) = compute_slice_boundaries(
            profile_df.select(F.hash(*keys).alias("key_hash")), num_salts
        )
        hot_hashes = find_heavy_hitters(hash_bounds)
        if not hot_hashes:
            return df.join(lookup, list(keys), how)
        is_hot = F.hash(*keys).isin(hot_hashes)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn("salt", row_salt).join(
        lookup.withColumn("salt", exploded_salts), [*keys, "salt"], how
    )
    return salted.drop("salt")
