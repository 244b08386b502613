"""Running aggregates over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.folds import SUM, Aggregators, build_agg_exprs
from tapewatch.scaling.quantiles import (
    compute_slice_boundaries,
    find_heavy_hitters,
    estimate_slice_count,
    with_slice,
)
from tapewatch.scaling.sizes import fits_broadcast
from tapewatch.sinks.scratch import materialize

MAX_TIE_RANK = 2**31 - 1


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggs: Aggregators,
    tie_rank: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``earlier_<column>`` for each column in ``aggs``, aggregated over the key's preceding rows (null if none).

    A plain window would sort all rows of a key in one task. Instead, hot keys (those exceeding one task's share) are
    split into chunks at the quantiles of the numeric ``order_by`` column. Each chunk is a separate window partition,
    and its results are combined with the totals of the preceding chunks. Keys must not be null.

    Choosing chunk boundaries requires a pass over ``df``, or over ``keys_like``, a cheaper DataFrame with a similar
    distribution of keys and ``order_by`` values. Boundaries affect only load balancing, never results.

    ``tie_rank`` breaks ties in ``order_by`` within a key. It must be a low-cardinality, non-negative integer column,
    and is also used to split groups of tied rows that are too large for one chunk.
    """
    order_cols = [order_by] if tie_rank is None else [order_by, tie_rank]
    key_hash = F.hash(*keys)
    profile_df = df if keys_like is None else keys_like
    hash_bounds, order_bounds = compute_slice_boundaries(
        profile_df.select(key_hash.alias("key_hash"), order_by),
        estimate_slice_count(profile_df),
    )
    hot_hashes = find_heavy_hitters(hash_bounds)
    if not hot_hashes:
        return df.withColumns(
            {
                f"earlier_{name}": value
                for name, value in _preceding_aggregates(aggs, keys, order_cols).items()
            }
        )

    chunk_id = F.col("chunk")
    if tie_rank is not None:
        in_large_tie = F.col(order_by).isin(find_heavy_hitters(order_bounds))
        chunk_id = F.shiftleft(chunk_id, 31) + F.when(in_large_tie, tie_rank).otherwise(
            MAX_TIE_RANK
        )
    chunked = with_slice(df, order_by, order_bounds, "chunk")
    chunked = chunked.withColumn(
        "chunk", F.when(key_hash.isin(hot_hashes), chunk_id).otherwise(0)
    )
    chunk_keys = [*keys, "chunk"]

    chunk_totals = (
        chunked.filter(key_hash.isin(hot_hashes))
        .groupBy(*chunk_keys)
        .agg(*build_agg_exprs(aggs))
    )
    carry = F.struct(
        *[
            value.alias(name)
            for name, value in _preceding_aggregates(aggs, keys, ["chunk"]).items()
        ]
    )
    with_carry = chunked.join(
        chunk_totals.select(*chunk_keys, carry.alias("carry")), chunk_keys, "left"
    )
    preceding_cols = {
        f"earlier_{name}": aggs[name].combine(F.col("carry")[name], value)
        for name, value in _preceding_aggregates(aggs, chunk_keys, order_cols).items()
    }
    return with_carry.withColumns(preceding_cols).drop("chunk", "carry")


def cumulative_aggregates(aggs: Aggregators) -> dict[str, Column]:
    """Return running aggregates that include the current row. Use after ``with_preceding_aggregates``."""
    return {
        name: agg.combine(F.col(f"earlier_{name}"), F.col(name))
        for name, agg in aggs.items()
    }


def with_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the key's preceding rows.

    The ``order_by`` columns may be of any type but must have no ties. Large inputs are range-partitioned into chunks.
    Range partitioning samples randomly, so the chunks are materialized before being read twice.
    """
    chunk_keys = [*keys, "chunk"]
    aggs = {size_col: SUM}
    if fits_broadcast(df):
        return df.withColumn(
            "offset",
            F.zeroifnull(_preceding_aggregates(aggs, keys, order_by)[size_col]),
        )
    chunked = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "chunk", F.spark_partition_id()
        )
    )
    chunk_totals = chunked.groupBy(*chunk_keys).agg(*build_agg_exprs(aggs))
    chunk_offsets = chunk_totals.select(
        *chunk_keys,
        _preceding_aggregates(aggs, keys, ["chunk"])[size_col].alias("carry"),
    )
    offset = F.zeroifnull("carry") + F.zeroifnull(
        _preceding_aggregates(aggs, chunk_keys, order_by)[size_col]
    )
    return chunked.join(chunk_offsets, chunk_keys).select(
        *df.columns, offset.alias("offset")
    )


def _preceding_aggregates(
    aggs: Aggregators, keys: Sequence[str], order_by: Sequence[Column | str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: agg.aggregate(name).over(window) for name, agg in aggs.items()}
