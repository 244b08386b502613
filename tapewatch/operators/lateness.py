"""Per-quote lateness, measured against the latest date that the quote's feed had already delivered.

That date, the feed's *stream date*, is a running maximum over the whole feed. It can only advance at the first quote of
each date, so the feed needs no sorting: every quote is resolved by a lookup in a table with one row per feed and date
(``get_first_arrivals``).
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import FIRST_DATE
from tapewatch.operators.windows import AnomalyRule, assign_windows
from tapewatch.scaling.lookup import join_lookup

MIN_ID_SENTINEL = -(2**63)

# Strides for a binary search over a feed's dates, enough to cover every date up to the year 9999.
SEARCH_STRIDES = [2**power for power in reversed(range(22))]


def get_first_arrivals(
    quotes: DataFrame, arrival_col: str, previous: DataFrame | None = None
) -> DataFrame:
    """Return the minimum of ``arrival_col`` as ``first_id`` for each ``feed_id`` and ``trade_date``.

    When streaming, ``previous`` is the result for the previous batch. Each feed's latest date is carried over from it,
    as if it had arrived before all quotes in this batch.
    """
    arrivals = quotes.select(
        "feed_id", "trade_date", F.col(arrival_col).alias("first_id")
    )
    if previous is not None:
        latest_dates = previous.groupBy("feed_id").agg(
            F.max("trade_date").alias("trade_date")
        )
        arrivals = arrivals.unionByName(
            latest_dates.withColumn("first_id", F.lit(MIN_ID_SENTINEL))
        )
    return arrivals.groupBy("feed_id", "trade_date").agg(
        F.min("first_id").alias("first_id")
    )


def window_close_delays(rule: AnomalyRule) -> range:
    """Return the delays, in days, at which each successive window containing a quote closes."""
    return range(rule.grace_days + 1, rule.grace_days + rule.window_days + 1)


def with_days_late(
    quotes: DataFrame,
    arrivals: DataFrame,
    arrival_col: str,
    delays: Iterable[int],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``days_late``: the largest of ``delays`` by which the quote lagged its feed's stream date, or 0 if none."""
    feed_window = Window.partitionBy("feed_id").orderBy(-F.unix_date("trade_date"))
    delays = sorted(set(delays))
    cutoff_ids = [
        F.min("first_id").over(
            feed_window.rangeBetween(Window.unboundedPreceding, -delay)
        )
        for delay in delays
    ]
    cutoffs = arrivals.select(
        "feed_id", "trade_date", F.array(*cutoff_ids).alias("overtaken_at")
    )
    reached_delays = [
        F.when(F.col(arrival_col) > F.col("overtaken_at")[i], delay)
        for i, delay in enumerate(delays)
    ]
    joined = join_lookup(
        quotes, cutoffs, ["feed_id", "trade_date"], keys_like=keys_like
    )
    return joined.withColumn("days_late", F.greatest(F.lit(0), *reached_delays)).drop(
        "overtaken_at"
    )


def with_stream_date(
    quotes: DataFrame,
    arrivals: DataFrame,
    arrival_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the exact ``stream_date`` at each quote. Each needs a binary search, so pass only quotes that require it."""
    feed_window = Window.partitionBy("feed_id").orderBy(F.desc("trade_date"))
    advances = arrivals.withColumn(
        "advances", F.col("first_id") == F.min("first_id").over(feed_window)
    ).filter("advances")
    # A feed's stream date advances at most once per date, so its whole timeline fits in a single row.
    sorted_advances = F.sort_array(F.collect_list(F.struct("first_id", "trade_date")))
    timelines = advances.groupBy("feed_id").agg(sorted_advances.alias("step"))
    timelines = timelines.select(
        "feed_id",
        F.col("step.first_id").alias("ids"),
        F.col("step.trade_date").alias("dates"),
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("ids", index + stride) <= F.col(arrival_col), index + stride
        ).otherwise(index)

    date_index = F.aggregate(F.lit(SEARCH_STRIDES), F.lit(0), advance_index)
    joined = join_lookup(quotes, timelines, ["feed_id"], keys_like=keys_like)
    return joined.select(
        *quotes.columns, F.get("dates", date_index).alias("stream_date")
    )


def first_open_window_start(rule: AnomalyRule) -> Column:
    """Return the start of a quote's earliest open window given its ``days_late``, or the next day if all are closed."""
    closed_windows = F.greatest(F.col("days_late") - rule.grace_days, F.lit(0))
    return F.greatest(
        F.date_add("trade_date", closed_windows + 1 - rule.window_days),
        F.lit(FIRST_DATE),
    )


def on_time_entries(
    quotes: DataFrame, arrivals: DataFrame, arrival_col: str, rule: AnomalyRule
) -> DataFrame:
    """Apply ``assign_windows``, restricted to the windows that were open when each quote arrived."""
    quotes_with_lateness = with_days_late(
        quotes, arrivals, arrival_col, window_close_delays(rule)
    )
    return assign_windows(quotes_with_lateness, rule).withColumn(
        "first_start", first_open_window_start(rule)
    )
