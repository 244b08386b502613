"""Approximate reports based on sketches: fixed-size summaries that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.dates import (
    month_start,
    year_and_month,
    format_year_month,
    format_year,
)
from tapewatch.operators.windows import DEFAULT_RULE, AnomalyRule, compute_window_ranges
from tapewatch.plans.inputs import read_ticks
from tapewatch.sinks.scratch import create_scratch_folder
from tapewatch.sinks.tables import SnapshotTable

# 2**14 registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# This many counters per potential heavy hitter keeps the count error below a fifth of the share threshold.
COUNTERS_PER_HEAVY_STOCK = 15


def approx_active_stocks(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stocks quoted per day, month, year and overall.

    One HyperLogLog sketch per day is stored at ``destination``. Longer periods are unions of the daily sketches.
    """
    daily_sketches = (
        read_ticks(spark, data_dir)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("tick_count"),
            F.hll_sketch_agg("stock", DISTINCT_SKETCH_BITS).alias("stocks"),
        )
    )
    stored_sketches = SnapshotTable(
        spark, destination or create_scratch_folder(spark)
    ).write(daily_sketches)
    trade_date = F.col("trade_date")
    periods = F.array(
        trade_date.cast("string"),
        format_year_month(trade_date),
        format_year(trade_date),
        F.lit("all"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("stocks"))
    return (
        stored_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("tick_count").alias("tick_count"), estimate.alias("stock_estimate"))
    )


def approx_range_quantiles(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    per_milles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate yearly quantiles of the window price range, to help choose a threshold for a target alert rate."""
    windows = compute_window_ranges(read_ticks(spark, data_dir), rule).filter(
        F.col("high") > 0
    )
    quantiles = F.percentile_approx(
        "high_low_diff",
        [per_mille / 1000 for per_mille in per_milles],
        QUANTILE_ACCURACY,
    )
    yearly_quantiles = windows.groupBy(format_year("start_date").alias("year")).agg(
        F.count("*").alias("window_count"),
        F.map_from_arrays(F.lit(list(per_milles)), quantiles).alias("estimates"),
    )
    estimates = yearly_quantiles.select(
        "year", "window_count", F.explode("estimates").alias("per_mille", "estimate")
    )
    return estimates.select("year", "per_mille", "window_count", "estimate")


def approx_heavy_stocks(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each month's heavy hitters by quote count, using a frequent-items sketch instead of exact per-stock counts.

    Every stock with at least ``share`` of the month's quotes is reported, and none with less than half that share.
    """
    max_stocks = math.ceil(1 / share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("stock"),
        F.lit(2 * max_stocks),
        F.lit(COUNTERS_PER_HEAVY_STOCK * max_stocks),
    )
    monthly_top_k = (
        read_ticks(spark, data_dir)
        .groupBy(month_start("trade_date").alias("month_start"))
        .agg(F.count("*").alias("month_ticks"), top_k.alias("frequent"))
    )
    candidates = monthly_top_k.select(
        "month_start",
        "month_ticks",
        F.inline("frequent").alias("stock", "tick_estimate"),
    )
    heavy_hitters = candidates.filter(
        F.col("tick_estimate") >= 0.75 * share * F.col("month_ticks")
    )
    return heavy_hitters.select(
        *year_and_month(), "stock", "month_ticks", "tick_estimate"
    )
