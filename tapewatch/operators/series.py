"""Indicators over each stock's daily time series.

All indicators take one row per stock and day, so a stock's window partition is bounded by the number of calendar days.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.dates import FIRST_DATE
from tapewatch.functions.folds import MAX, MIN
from tapewatch.functions.prices import RANGE_AGGREGATORS, relative_range
from tapewatch.operators.quotes import get_latest_daily_quotes
from tapewatch.scaling.sizes import estimate_partition_count

# exp() of this value fits comfortably in a double, while exp() of its negative is negligible in a sum.
SAFE_EXPONENT = 500

# Target size of stored quotes per trailing-range task. Sorting the daily rows takes about 20 times as much memory.
TRAILING_TASK_BYTES = 8 * 2**20


def stock_date_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date. ``rangeBetween`` bounds are in days."""
    return Window.partitionBy("stock").orderBy(F.unix_date("trade_date"))


def daily_ranges(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``low``, ``high`` and any ``extra_aggs`` by stock and ``trade_date``."""
    price_aggs = [F.min("low_price").alias("low"), F.max("high_price").alias("high")]
    return quotes.groupBy("stock", "trade_date").agg(*price_aggs, *extra_aggs)


def adjusted_closes(ticks: DataFrame) -> DataFrame:
    """Return the latest ``adj_close`` per stock and day, unless it is 0, with ``previous_close`` and ``log_return``."""
    closes = (
        get_latest_daily_quotes(ticks)
        .filter(F.col("adj_close") > 0)
        .select("stock", "trade_date", "adj_close")
    )
    closes = closes.withColumn(
        "previous_close", F.lag("adj_close").over(stock_date_window())
    )
    return closes.withColumn(
        "log_return", F.ln(F.col("adj_close") / F.col("previous_close"))
    )


def compute_relative_daily_ranges(ticks: DataFrame) -> DataFrame:
    """Compute the relative ``day_range`` per stock and day, excluding days whose high is 0 or below the low."""
    daily = daily_ranges(ticks).filter(
        (F.col("high") > 0) & (F.col("high") >= F.col("low"))
    )
    return daily.select("stock", "trade_date", relative_range().alias("day_range"))


def with_rolling_stats(closes: DataFrame, window_size: int) -> DataFrame:
    """Add the ``moving_avg`` of closes and ``volatility`` of returns, each null until it has ``window_size`` values."""
    rolling_window = stock_date_window().rowsBetween(1 - window_size, Window.currentRow)
    row_number = F.row_number().over(stock_date_window())
    return closes.withColumns(
        {
            "moving_avg": F.when(
                row_number >= window_size, F.avg("adj_close").over(rolling_window)
            ),
            "volatility": F.when(
                row_number > window_size,
                F.stddev_samp("log_return").over(rolling_window),
            ),
        }
    )


def _earliest_max_struct(value: Column, *extra_cols: str) -> Column:
    """Build a struct whose maximum has the greatest ``value``, with ties broken by earliest date."""
    return F.struct(
        value.alias("value"),
        (-F.unix_date("trade_date")).alias("earliness"),
        "trade_date",
        *extra_cols,
    )


def compute_trailing_ranges(daily: DataFrame, span_days: int) -> DataFrame:
    """For each row of ``daily_ranges``, compute the range over the ``span_days`` calendar days ending on that date.

    A sliding frame would re-aggregate the whole span for every row. Instead, dates are split into blocks of one span.
    Each window is then the head of its own block plus the tail of the previous one, so two running aggregates suffice.

    Each aggregate sorts all rows in a task, so the input is repartitioned by stock with a partition count that scales
    with its size. Otherwise Spark would coalesce partitions by their compressed size, before the rows are duplicated.
    """
    epoch_day = F.unix_date("trade_date")
    daily = daily.repartition(
        estimate_partition_count(daily, TRAILING_TASK_BYTES), "stock"
    )
    daily = daily.withColumn("place", F.pmod(epoch_day, F.lit(span_days)))
    # Emit each row twice: once for its own block and once as a tail row for the next block.
    exploded = daily.withColumn(
        "is_tail", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_tail = F.col("is_tail")
    exploded = exploded.withColumn(
        "block", F.floor(epoch_day / span_days) + is_tail.cast("int")
    )

    block_window = Window.partitionBy("stock", "block")
    head_window = block_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_window = block_window.orderBy(F.desc("place")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    agg_specs = {
        "low": (MIN, F.col("low")),
        "top": (MAX, _earliest_max_struct(F.col("high"))),
        "first_date": (MIN, F.col("trade_date")),
    }

    # Aggregate the tails first, so the second sort sees each day only once.
    tail_aggs = {
        f"tail_{name}": agg.aggregate(F.when(is_tail, value)).over(tail_window)
        for name, (agg, value) in agg_specs.items()
    }
    combined_aggs = {
        name: agg.combine(agg.aggregate(value).over(head_window), F.col(f"tail_{name}"))
        for name, (agg, value) in agg_specs.items()
    }
    trailing_ranges = (
        exploded.withColumns(tail_aggs).filter(~is_tail).withColumns(combined_aggs)
    )
    trade_date = F.col("trade_date")
    return trailing_ranges.select(
        "stock",
        "trade_date",
        "low",
        F.col("top.value").alias("high"),
        relative_range("low", "top.value").alias("high_low_diff"),
        F.col("top.trade_date").alias("high_date"),
        (
            (F.col("top.trade_date") == trade_date) & (F.col("first_date") < trade_date)
        ).alias("is_new_high"),
    )


def compute_ranges_by_length(daily: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """From ``daily_ranges``, compute ``low_<length>`` and ``high_<length>`` for each window ``start`` (an epoch day).

    Each stock's series is padded with the missing dates on which a window can start; windows without quotes are null.
    Each length is built from a few windows of the next shorter length, so long windows cost no more than short ones.
    """
    epoch_day = F.unix_date("trade_date")
    first_start = F.greatest(
        epoch_day - (max(lengths) - 1),
        F.lag(epoch_day).over(stock_date_window()) + 1,
        F.unix_date(F.lit(FIRST_DATE)),
    )
    padded = daily.withColumn("first_start", first_start).withColumn(
        "start", F.explode(F.sequence("first_start", epoch_day))
    )
    one_day_cols = [
        F.when(F.col("start") == epoch_day, F.col(name)).alias(f"{name}_1")
        for name in RANGE_AGGREGATORS
    ]
    windows = padded.select("stock", "start", *one_day_cols)
    start_window = Window.partitionBy("stock").orderBy("start")

    def combine_subwindows(name: str, sub_length: int, length: int) -> Column:
        offsets = [
            *range(sub_length, length - sub_length, sub_length),
            length - sub_length,
        ]
        sub_value = F.col(f"{name}_{sub_length}")
        return reduce(
            RANGE_AGGREGATORS[name].combine,
            [F.lead(sub_value, offset).over(start_window) for offset in offsets],
            sub_value,
        )

    for sub_length, length in pairwise(sorted({1, *lengths})):
        windows = windows.withColumns(
            {
                f"{name}_{length}": combine_subwindows(name, sub_length, length)
                for name in RANGE_AGGREGATORS
            }
        )
    return windows


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each stock's maximum ``drawdown``, with its peak, trough and recovery dates."""
    with_peak = closes.withColumn(
        "peak",
        F.max(_earliest_max_struct(F.col("adj_close"))).over(stock_date_window()),
    )
    drawdown = _earliest_max_struct(relative_range("adj_close", "peak.value"), "peak")
    with_max_drawdown = with_peak.withColumn(
        "worst", F.max(drawdown).over(Window.partitionBy("stock"))
    )

    has_drawdown = F.col("worst.value") > 0
    recovered = (F.col("trade_date") > F.col("worst.trade_date")) & (
        F.col("adj_close") >= F.col("worst.peak.value")
    )
    return with_max_drawdown.groupBy("stock").agg(
        F.max("worst.value").alias("drawdown"),
        F.max(F.when(has_drawdown, F.col("worst.peak.trade_date"))).alias("peak_date"),
        F.max(F.when(has_drawdown, F.col("worst.trade_date"))).alias("trough_date"),
        F.min(F.when(has_drawdown & recovered, F.col("trade_date"))).alias(
            "recovery_date"
        ),
    )


def detect_price_adjustments(quotes: DataFrame, min_ratio: float) -> DataFrame:
    """Find lasting changes in the adjustment factor (adjusted / unadjusted close), with their size as ``ratio``.

    Expects the output of ``get_latest_daily_quotes``. A bad adjusted close also changes the factor, but only for one
    quote, so the previous and next quotes must show no step change. Detection therefore needs two quotes on each side
    of a step: at a stock's second quote it is indistinguishable from a bad first quote, and at the last quote it can't
    be confirmed yet.
    """
    positive_quotes = quotes.filter(
        (F.col("close_price") > 0) & (F.col("adj_close") > 0)
    )
    factors = positive_quotes.withColumn(
        "factor", F.col("adj_close") / F.col("close_price")
    )

    def factor_ratio(lag: int) -> Column:
        current, previous = (
            F.lag("factor", offset).over(stock_date_window())
            for offset in (lag, lag + 1)
        )
        return F.try_divide(current, previous)

    def is_step(name: str) -> Column:
        return (F.col(name) >= min_ratio) | (F.col(name) * min_ratio <= 1)

    ratios = factors.withColumns(
        {
            "ratio_before": factor_ratio(1),
            "ratio": factor_ratio(0),
            "ratio_after": factor_ratio(-1),
        }
    )
    adjustments = ratios.filter(
        is_step("ratio") & ~is_step("ratio_before") & ~is_step("ratio_after")
    )
    return adjustments.select(*quotes.columns, "ratio")


def with_exponential_moving_avg(ranges: DataFrame, weight: float) -> DataFrame:
    """Add ``smoothed``, the exponential moving average of ``day_range`` with smoothing factor ``weight``.

    The average is seeded with the first value. The recurrence unrolls to a running sum of values divided by the
    cumulative decay, then scaled back down. To avoid overflow on long histories, the scale resets in blocks, each of
    which carries over the previous block's result. The carry-over decays below double precision by the end of a block.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = math.ceil(SAFE_EXPONENT / -math.log(decay))

    row_index = F.col("row")
    index_in_block = F.col("row") % block_size
    numbered = ranges.withColumn("row", F.row_number().over(stock_date_window()) - 1)
    scaled = (
        F.when(row_index == 0, 1.0).otherwise(weight)
        * F.col("day_range")
        / F.pow(decay, index_in_block)
    )
    block_window = Window.partitionBy("stock", row_index - index_in_block).orderBy(
        "trade_date"
    )
    partial_sums = numbered.withColumn(
        "own", F.sum(scaled).over(block_window) * F.pow(decay, index_in_block)
    )

    preceding_window = stock_date_window().rowsBetween(Window.unboundedPreceding, -1)
    carry_over = F.last(
        F.when(index_in_block == block_size - 1, F.col("own")), ignorenulls=True
    ).over(preceding_window)
    smoothed = F.col("own") + F.coalesce(
        carry_over * F.pow(decay, index_in_block + 1), F.lit(0.0)
    )
    return partial_sums.select(
        *ranges.columns, F.least(smoothed, F.lit(1.0)).alias("smoothed")
    )


def compute_sigma_clipped_baselines(ranges: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each stock's mean and standard deviation of ``day_range`` after iterative upper sigma clipping.

    Clipping removes only the highest values, so the remainder is a prefix of the sorted values. Removing outliers
    lowers the bound, so iteration never skips a stable prefix. It therefore converges on the longest prefix whose last
    value is within that prefix's own bound, which a single running window can find.
    """
    if num_stddevs < 1:
        raise ValueError(f"clipping needs at least one deviation, not {num_stddevs}")
    value = F.col("day_range")
    prefix_window = Window.partitionBy("stock").orderBy("day_range")
    prefix_stats = ranges.withColumns(
        {
            "kept_days": F.count("*").over(prefix_window),
            "range_mean": F.avg(value).over(prefix_window),
            "range_deviation": F.stddev_samp(value).over(prefix_window),
            "all_equal": value == F.min(value).over(prefix_window),
        }
    )
    is_stable = F.col("all_equal") | (
        value <= F.col("range_mean") + num_stddevs * F.col("range_deviation")
    )
    stable_length = F.when(is_stable, F.col("kept_days"))
    return prefix_stats.groupBy("stock").agg(
        F.max(stable_length).alias("kept_days"),
        (F.count("*") - F.max(stable_length)).alias("removed_days"),
        F.max_by("range_mean", stable_length).alias("range_mean"),
        F.max_by("range_deviation", stable_length).alias("range_deviation"),
    )
