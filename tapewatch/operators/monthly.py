"""The monthly summary: average close, lowest low, highest high and total volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.dates import month_start, year_and_month
from tapewatch.functions.folds import MAX, MIN, SUM, build_agg_exprs
from tapewatch.scaling.running import cumulative_aggregates, with_preceding_aggregates

# The average is stored as a count and a sum, so that totals can be merged and rolled up exactly.
MONTHLY_AGGREGATORS = {
    "tick_count": SUM,
    "close_sum": SUM,
    "low": MIN,
    "high": MAX,
    "volume_sum": SUM,
}


def _per_quote_totals(quotes: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return quotes.select(
        *passthrough_cols,
        month_start("trade_date").alias("month_start"),
        F.lit(1).cast("long").alias("tick_count"),
        F.col("close_price").alias("close_sum"),
        F.col("low_price").alias("low"),
        F.col("high_price").alias("high"),
        F.col("volume").alias("volume_sum"),
    )


def monthly_totals(quotes: DataFrame, by: Sequence[str] = ("stock",)) -> DataFrame:
    """Apply ``MONTHLY_AGGREGATORS`` to a batch or streaming DataFrame, grouping on ``by`` and ``month_start``."""
    return (
        _per_quote_totals(quotes, by)
        .groupBy(*by, "month_start")
        .agg(*build_agg_exprs(MONTHLY_AGGREGATORS))
    )


def running_totals(ticks: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
    """Return the running totals for each tick's stock and month, up to and including that tick."""
    passthrough_cols = ["tick_id", "stock"]
    tick_totals = _per_quote_totals(ticks, passthrough_cols)
    proxy_totals = (
        None if keys_like is None else _per_quote_totals(keys_like, passthrough_cols)
    )
    running = with_preceding_aggregates(
        tick_totals,
        ["stock", "month_start"],
        "tick_id",
        MONTHLY_AGGREGATORS,
        keys_like=proxy_totals,
    )
    return running.withColumns(cumulative_aggregates(MONTHLY_AGGREGATORS)).select(
        *tick_totals.columns
    )


def close_average() -> Column:
    """Return the average close for a row of monthly totals."""
    return (F.col("close_sum") / F.col("tick_count")).alias("close_avg")


def summary_measures() -> list[Column]:
    """Return the four published measures for a row of monthly totals."""
    return [close_average(), F.col("low"), F.col("high"), F.col("volume_sum")]


def monthly_summary(totals: DataFrame) -> DataFrame:
    """Select the published summary columns from monthly totals that include ``stock_name``."""
    return totals.select(
        *year_and_month(), "stock", "stock_name", "tick_count", *summary_measures()
    )
