"""Daily stock series aligned to the market calendar: the days on which any stock was quoted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.operators.gaps import build_market_calendar
from tapewatch.operators.quotes import get_latest_daily_quotes
from tapewatch.operators.series import adjusted_closes, stock_date_window
from tapewatch.sinks.scratch import materialize


def build_adjusted_history(ticks: DataFrame) -> DataFrame:
    """Return one row per stock and market day, from its first quote to its last, using ticks with positive closes.

    Each day uses its latest quote, with prices scaled by the close's adjustment factor. Days without a quote are
    forward-filled: all four prices take the adjusted close of the preceding ``quote_date``, and the volume is 0.
    """
    valid_ticks = ticks.filter((F.col("close_price") > 0) & (F.col("adj_close") > 0))
    calendar = F.broadcast(
        materialize(build_market_calendar(valid_ticks).select("trade_date", "day_no"))
    )
    quotes = get_latest_daily_quotes(valid_ticks).join(calendar, "trade_date")
    quotes = quotes.withColumn(
        "last_day_no",
        F.coalesce(F.lead("day_no").over(stock_date_window()) - 1, "day_no"),
    )
    days = quotes.withColumnRenamed("trade_date", "quote_date")
    days = days.withColumn(
        "day_no", F.explode(F.sequence("day_no", "last_day_no"))
    ).join(calendar, "day_no")
    is_quoted = F.col("trade_date") == F.col("quote_date")
    close = F.col("adj_close")

    def adjust_price(name: str) -> Column:
        scaled = F.col(f"{name}_price") * close / F.col("close_price")
        return F.when(is_quoted, scaled).otherwise(close).alias(f"adj_{name}")

    volume = F.when(is_quoted, F.col("volume")).otherwise(0.0).alias("volume")
    return days.select(
        "stock",
        "trade_date",
        "quote_date",
        *map(adjust_price, ("open", "high", "low")),
        close,
        volume,
    )


def compute_market_betas(ticks: DataFrame) -> DataFrame:
    """Compute each stock's ``return_count``, and the ``beta`` and ``correlation`` of its returns against the market's.

    A return is the log change in adjusted close since the previous market day, and the market return is that day's mean
    across stocks. Both measures are null if either series is constant.
    """
    closes = adjusted_closes(ticks).withColumn(
        "day_before", F.lag("trade_date").over(stock_date_window())
    )
    closes = materialize(
        closes.select("stock", "trade_date", "day_before", "log_return")
    )
    # Safe to broadcast: the calendar and the market returns each have at most 366 small rows per year.
    returns = closes.join(
        F.broadcast(build_market_calendar(closes)),
        ["trade_date", "day_before"],
        "left_semi",
    )
    market_returns = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg("log_return").alias("market"))
    )

    both_vary = (F.min("log_return") < F.max("log_return")) & (
        F.min("market") < F.max("market")
    )
    covariance = F.when(both_vary, F.covar_pop("log_return", "market"))
    beta = F.try_divide(covariance, F.var_pop("market")).alias("beta")
    correlation = F.try_divide(
        covariance, F.stddev_pop("log_return") * F.stddev_pop("market")
    ).alias("correlation")
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("stock")
        .agg(F.count("*").alias("return_count"), beta, correlation)
    )
