"""Reports on daily time series, per stock and market-wide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.folds import SUM
from tapewatch.operators import series
from tapewatch.operators.market import compute_market_betas
from tapewatch.operators.quotes import get_latest_daily_quotes
from tapewatch.plans.inputs import read_ticks
from tapewatch.scaling.running import cumulative_aggregates, with_preceding_aggregates
from tapewatch.sinks.scratch import materialize


def rolling_close_stats(
    spark: SparkSession, data_dir: str, trading_days: int = 20
) -> DataFrame:
    """Compute each stock's daily log return, moving average and rolling volatility from adjusted closes."""
    closes = series.adjusted_closes(read_ticks(spark, data_dir))
    return series.with_rolling_stats(closes, trading_days).drop("previous_close")


def trailing_year_range(
    spark: SparkSession, data_dir: str, span_days: int = 365
) -> DataFrame:
    """Compute the trailing one-year low, high and range per stock and day, and flag new yearly highs."""
    return series.compute_trailing_ranges(
        series.daily_ranges(read_ticks(spark, data_dir)), span_days
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and its recovery date."""
    return series.compute_max_drawdowns(
        series.adjusted_closes(read_ticks(spark, data_dir))
    )


def share_splits(
    spark: SparkSession, data_dir: str, min_ratio: float = 1.2
) -> DataFrame:
    """Detect stock splits, which look like anomalies in unadjusted prices. ``ratio`` is new shares per old share."""
    adjustments = series.detect_price_adjustments(
        get_latest_daily_quotes(read_ticks(spark, data_dir)), min_ratio
    )
    split_type = F.when(F.col("ratio") > 1, "split").otherwise("reverse_split")
    return adjustments.select("stock", "trade_date", "ratio", split_type.alias("kind"))


def smoothed_daily_range(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Compute the exponential moving average of each stock's daily price range, as a volatility baseline."""
    return series.with_exponential_moving_avg(
        series.compute_relative_daily_ranges(read_ticks(spark, data_dir)), weight
    )


def clipped_range_baseline(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3
) -> DataFrame:
    """Compute each stock's baseline daily range after sigma-clipping outliers, for setting per-stock thresholds."""
    return series.compute_sigma_clipped_baselines(
        series.compute_relative_daily_ranges(read_ticks(spark, data_dir)), num_stddevs
    )


def market_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta, to identify which stocks move with the market."""
    return compute_market_betas(read_ticks(spark, data_dir))


def daily_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rising, falling and unchanged stocks, and compute the exact median close-to-close ratio.

    Spark's ``median`` would collect all of a day's stocks in one task. Instead, the distinct ratios are counted and
    ranked with a running sum that splits oversized days across tasks.
    """
    close = F.col("adj_close")
    prev_close = F.col("previous_close")
    directions = {
        "rising": close > prev_close,
        "falling": close < prev_close,
        "unchanged": close == prev_close,
    }
    ratios = materialize(
        series.adjusted_closes(read_ticks(spark, data_dir))
        .filter(prev_close.isNotNull())
        .groupBy("trade_date", (close / prev_close).alias("ratio"))
        .agg(
            F.count("*").alias("moves"),
            *[F.count_if(cond).alias(name) for name, cond in directions.items()]
        )
    )
    daily_totals = ratios.groupBy("trade_date").agg(
        (F.sum("moves") / 2).alias("half"),
        *[F.sum(name).alias(name) for name in directions]
    )
    aggregators = {"moves": SUM}
    ranked = with_preceding_aggregates(
        ratios.select("trade_date", "ratio", "moves"),
        ["trade_date"],
        "ratio",
        aggregators,
    )
    rank = cumulative_aggregates(aggregators)["moves"]
    lower_median = F.min(F.when(rank >= F.col("half"), F.col("ratio")))
    upper_median = F.min(F.when(rank > F.col("half"), F.col("ratio")))
    # Safe to broadcast: ``daily_totals`` has at most 366 narrow rows per year, regardless of the number of quotes.
    return (
        ranked.join(F.broadcast(daily_totals), "trade_date")
        .groupBy("trade_date", *directions)
        .agg(((lower_median + upper_median) / 2).alias("median_ratio"))
    )
