"""Gaps in a stock's quotes, counted in market days: the days on which any stock was quoted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.sinks.scratch import materialize

DAYS_PER_MASK = 64


def build_market_calendar(quotes: DataFrame) -> DataFrame:
    """Return each market ``trade_date`` with its ``day_no`` and adjacent market days, ``day_before`` and ``day_after``.

    It has at most 366 small rows per year regardless of input size, so it fits in a single row and can be broadcast.
    """
    dates = (
        quotes.select("trade_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("trade_date")).alias("dates"))
    )
    return dates.select(
        "dates", F.posexplode("dates").alias("day_no", "trade_date")
    ).select(
        "trade_date",
        "day_no",
        F.get("dates", F.col("day_no") - 1).alias("day_before"),
        F.get("dates", F.col("day_no") + 1).alias("day_after"),
    )


def find_quote_gaps(quotes: DataFrame) -> DataFrame:
    """Find each maximal run of market days on which a stock has no quote, between two days on which it has one."""
    calendar = F.broadcast(materialize(build_market_calendar(quotes)))
    boundaries = _find_island_boundaries(quotes.join(calendar, "trade_date")).join(
        calendar, "day_no"
    )
    stock_window = Window.partitionBy("stock").orderBy("day_no")
    gaps = boundaries.select(
        "stock",
        F.lag("day_after").over(stock_window).alias("first_missing"),
        F.col("day_before").alias("last_missing"),
        F.when(
            F.col("begins"), F.col("day_no") - F.lag("day_no").over(stock_window) - 1
        ).alias("missing_days"),
    )
    return gaps.filter(F.col("missing_days") > 0)


def _find_island_boundaries(quotes: DataFrame) -> DataFrame:
    """Return the first and last ``day_no`` of each stock's islands of consecutive days; ``begins`` flags the first.

    Days are aggregated into bitmasks, so only the boundaries need sorting. Islands are also split where a mask ends.
    """
    day_bit = F.expr(f"shiftleft(1L, day_no % {DAYS_PER_MASK})")
    first_day = (F.floor(F.col("day_no") / DAYS_PER_MASK) * DAYS_PER_MASK).alias(
        "first_day"
    )
    masks = quotes.groupBy("stock", first_day).agg(F.bit_or(day_bit).alias("quoted"))
    days = masks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_MASK - 1)))
    )

    def is_set(mask: Column) -> Column:
        return F.getbit(mask, "place") == 1

    is_start = ~is_set(F.shiftleft("quoted", 1))
    is_end = ~is_set(F.shiftrightunsigned("quoted", 1))
    boundaries = days.filter(is_set(F.col("quoted")) & (is_start | is_end))
    return boundaries.select(
        "stock",
        (F.col("first_day") + F.col("place")).alias("day_no"),
        is_start.alias("begins"),
    )
