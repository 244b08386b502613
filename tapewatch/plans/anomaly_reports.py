"""Reports on hopping-window price ranges, computed from all valid ticks, including late arrivals."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.folds import MAX, MIN, build_agg_exprs
from tapewatch.functions.prices import RANGE_AGGREGATORS, relative_range
from tapewatch.operators.quotes import tick_error_reason
from tapewatch.operators.series import (
    stock_date_window,
    daily_ranges,
    compute_ranges_by_length,
)
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    AnomalyRule,
    merge_anomaly_episodes,
    aggregate_by_window,
    filter_anomalous_windows,
    assign_windows,
    compute_window_ranges,
)
from tapewatch.plans.inputs import read_ticks


def hopping_window_ranges(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the price range for every stock and window, so any threshold can be applied downstream."""
    windows = compute_window_ranges(read_ticks(spark, data_dir), rule)
    return windows.select(
        "stock", "start_date", "end_date", "low", "high", "high_low_diff", "tick_count"
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Merge each stock's overlapping anomalous windows into episodes, labeled with the price ``direction``."""
    low_date = F.col("low_date")
    high_date = F.col("high_date")
    direction = (
        F.when(low_date < high_date, "rise")
        .when(low_date > high_date, "fall")
        .otherwise("same_day")
    )
    return merge_anomaly_episodes(read_ticks(spark, data_dir), rule).withColumn(
        "direction", direction
    )


def split_adjusted_anomalies(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Compare anomalies on unadjusted and split-adjusted prices, to distinguish real price moves from stock splits."""
    ticks = read_ticks(spark, data_dir).filter(
        (F.col("close_price") > 0) & (F.col("adj_close") > 0)
    )
    factor = F.col("adj_close") / F.col("close_price")
    entries = assign_windows(ticks, rule).withColumns(
        {f"adjusted_{bound}": F.col(bound) * factor for bound in RANGE_AGGREGATORS}
    )
    windows = aggregate_by_window(
        entries, {**RANGE_AGGREGATORS, "adjusted_low": MIN, "adjusted_high": MAX}
    ).select(
        "stock",
        "start_date",
        rule.end_date().alias("end_date"),
        relative_range().alias("printed_diff"),
        relative_range("adjusted_low", "adjusted_high").alias("adjusted_diff"),
    )
    is_raw_anomaly = rule.exceeded_by(F.col("printed_diff"))
    is_adj_anomaly = rule.exceeded_by(F.col("adjusted_diff"))
    verdict = (
        F.when(is_raw_anomaly & is_adj_anomaly, "both")
        .when(is_raw_anomaly, "printed_only")
        .otherwise("adjusted_only")
    )
    return windows.filter(is_raw_anomaly | is_adj_anomaly).withColumn(
        "verdict", verdict
    )


def relative_anomalies(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    factor: float = 5,
) -> DataFrame:
    """Return the windows whose range exceeds ``factor`` times the stock's median range, ``usual_diff``.

    A single threshold for all stocks misses unusual moves in low-volatility stocks. ``alerted`` flags the windows that
    the rule also detects.
    """
    price_range = F.col("high_low_diff")
    median_range = F.col("usual_diff")
    windows = compute_window_ranges(read_ticks(spark, data_dir), rule).filter(
        price_range >= 0
    )
    # Partition size is bounded: a stock has at most one window per day, regardless of its tick count.
    with_median = windows.withColumn(
        "usual_diff", F.median(price_range).over(Window.partitionBy("stock"))
    )
    outliers = with_median.filter(
        (median_range > 0) & (price_range > factor * median_range)
    )
    return outliers.select(
        "stock",
        "start_date",
        "end_date",
        price_range,
        median_range,
        rule.exceeded_by(price_range).alias("alerted"),
    )


def false_alarms(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    max_high_low_ratio: float = 10,
) -> DataFrame:
    """Return the anomalies caused only by bad quotes, with the range excluding those quotes as ``sound_diff``.

    A quote is bad if its prices are inconsistent, or if its high exceeds ``max_high_low_ratio`` times its low.
    """
    is_valid = tick_error_reason().isNull() & (
        F.col("high_price") <= max_high_low_ratio * F.col("low_price")
    )
    entries = assign_windows(read_ticks(spark, data_dir), rule)
    entries = entries.withColumns(
        {
            f"sound_{bound}": F.when(is_valid, F.col(bound))
            for bound in RANGE_AGGREGATORS
        }
    )
    anomalies = filter_anomalous_windows(
        aggregate_by_window(
            entries, {**RANGE_AGGREGATORS, "sound_low": MIN, "sound_high": MAX}
        ),
        rule,
    )
    valid_range = relative_range("sound_low", "sound_high")
    return anomalies.filter(~rule.exceeded_by(valid_range).eqNullSafe(True)).select(
        "stock",
        "start_date",
        "end_date",
        "high_low_diff",
        valid_range.alias("sound_diff"),
    )


def market_stress_windows(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """For each window, return the share of quoted stocks that were anomalous and the one with the largest range."""
    price_range = F.col("high_low_diff")
    anomaly_cols = [
        F.when(rule.exceeded_by(price_range), F.col(name)).alias(name)
        for name in ("stock", "high_low_diff")
    ]
    # Finding the largest anomaly requires a sort, so pre-aggregate each window's many normal stocks into one row.
    counts = (
        compute_window_ranges(read_ticks(spark, data_dir), rule)
        .groupBy("start_date", "end_date", *anomaly_cols)
        .count()
    )
    largest_anomaly = F.min(
        F.when(
            price_range.isNotNull(),
            F.struct((-price_range).alias("rank"), "stock", price_range),
        )
    )
    market_stats = counts.groupBy("start_date", "end_date").agg(
        F.sum("count").alias("stock_count"),
        F.count(price_range).alias("anomaly_count"),
        largest_anomaly.alias("worst"),
    )
    return market_stats.select(
        "start_date",
        "end_date",
        "stock_count",
        "anomaly_count",
        (F.col("anomaly_count") / F.col("stock_count")).alias("anomaly_share"),
        F.col("worst.stock").alias("worst_stock"),
        F.col("worst.high_low_diff").alias("worst_diff"),
    )


def anomaly_aftermath(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Measure how the adjusted close moved in the trading days after each anomalous window.

    Forward close ratios are computed per day. Days near a large price move are then exploded into their windows, and
    each window takes the ratios of its last trading day.
    """
    daily = daily_ranges(
        read_ticks(spark, data_dir),
        F.max_by("adj_close", "tick_id").alias("base_close"),
    )
    ratios = {
        f"ratio_{horizon}": F.try_divide(
            F.lead("base_close", horizon).over(stock_date_window()), "base_close"
        )
        for horizon in horizons
    }
    last_day_aggs = [
        F.max_by(name, "trade_date").alias(name) for name in ["base_close", *ratios]
    ]
    centered_window = stock_date_window().rangeBetween(
        1 - rule.window_days, rule.window_days - 1
    )
    nearby_aggs = {
        f"{bound}_nearby": agg.aggregate(bound).over(centered_window)
        for bound, agg in RANGE_AGGREGATORS.items()
    }
    windows = (
        daily.withColumns({**ratios, **nearby_aggs})
        .filter(rule.reached_by(relative_range("low_nearby", "high_nearby")))
        .withColumn(
            "start_date", F.explode(F.sequence(rule.first_start(), "trade_date"))
        )
        .groupBy("stock", "start_date")
        .agg(*build_agg_exprs(RANGE_AGGREGATORS), *last_day_aggs)
    )
    return filter_anomalous_windows(windows, rule).select(
        "stock", "start_date", "high_low_diff", "base_close", *ratios
    )


def anomaly_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (1, 3, 7, 14, 30),
    percents: Sequence[int] = (10, 20, 40, 60),
) -> DataFrame:
    """Count anomalies for every combination of window length and percent in a single pass, to help tune the rule."""
    rules = {
        f"anomalies_{i}": AnomalyRule(*params)
        for i, params in enumerate(product(lengths, percents))
    }
    ranges = {
        length: relative_range(f"low_{length}", f"high_{length}") for length in lengths
    }
    counts_by_stock = (
        compute_ranges_by_length(daily_ranges(read_ticks(spark, data_dir)), lengths)
        .groupBy("stock")
        .agg(
            *[
                F.count(f"high_{length}").alias(f"windows_{length}")
                for length in lengths
            ],
            *[
                F.count_if(rule.exceeded_by(ranges[rule.window_days])).alias(name)
                for name, rule in rules.items()
            ],
        )
    )
    rule_summaries = [
        F.struct(
            F.lit(rule.window_days).alias("window_days"),
            F.lit(rule.percent).alias("percent"),
            F.zeroifnull(F.sum(f"windows_{rule.window_days}")).alias("window_count"),
            F.zeroifnull(F.sum(name)).alias("anomaly_count"),
            F.count_if(F.col(name) > 0).alias("stock_count"),
        )
        for name, rule in rules.items()
    ]
    return counts_by_stock.agg(F.array(*rule_summaries).alias("choices")).select(
        F.inline("choices")
    )
