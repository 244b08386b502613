"""Hopping windows over calendar days, and the anomaly detection rule applied to them.

With N-day windows, each quote belongs to N windows. Instead of being duplicated for each one, quotes are aggregated
into one row per stock and week, with arrays holding the seven windows that start in that week. This takes a single
aggregation and no sort. Map-side partial aggregation reduces a hot stock to one row per task and week before the
shuffle.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import FIRST_DATE
from tapewatch.functions.folds import MAX, MIN, SUM, Aggregators, build_agg_exprs
from tapewatch.functions.prices import RANGE_AGGREGATORS, relative_range
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import materialize

# Weeks start on Saturday, so all three-day windows containing a weekday quote start in the same week.
EPOCH_WEEK_START = datetime.date(1959, 12, 26)
DAYS_PER_WEEK = 7

# A relative range never decreases as quotes are added, except by a rounding error of up to this amount.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class AnomalyRule:
    """A window of ``window_days`` is anomalous if its price range is more than ``percent`` of its high.

    In streaming, a window accepts late quotes until a quote dated ``grace_days`` or more after its end arrives.
    """

    window_days: int = 3
    percent: float = 40
    grace_days: int = 0

    def __post_init__(self):
        if self.window_days < 1 or self.percent < 0 or self.grace_days < 0:
            raise ValueError(
                f"a window lasts at least a day, and percent and grace can't be negative: {self}"
            )

    @property
    def threshold(self) -> float:
        """The ``percent`` threshold as a fraction."""
        return self.percent / 100

    def exceeded_by(self, price_range: Column) -> Column:
        """Check whether a relative range is strictly above the threshold. A null range returns null."""
        return price_range > self.threshold

    def reached_by(self, price_range: Column) -> Column:
        """Check whether a subset of the quotes in a relative range could be anomalous, allowing for rounding error."""
        return price_range > self.threshold - ROUNDING_TOLERANCE

    def first_start(self) -> Column:
        """Return the start date of the earliest window containing ``trade_date``."""
        return F.greatest(
            F.date_sub("trade_date", self.window_days - 1), F.lit(FIRST_DATE)
        )

    def end_date(self) -> Column:
        """Return the exclusive end date of the window starting on ``start_date``."""
        return F.date_add("start_date", self.window_days)


DEFAULT_RULE = AnomalyRule()


def assign_windows(quotes: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Add each quote's ``low`` and ``high``, and the ``first_start`` and ``last_start`` of its windows."""
    prices = {"low": F.col("low_price"), "high": F.col("high_price")}
    return quotes.withColumns(
        {**prices, "first_start": rule.first_start(), "last_start": F.col("trade_date")}
    )


def aggregate_by_week(
    entries: DataFrame,
    aggregators: Aggregators = RANGE_AGGREGATORS,
    keys: Sequence[str] = ("stock",),
) -> DataFrame:
    """Aggregate the output of ``assign_windows`` by ``keys`` and ``week``, into arrays with one element per window."""
    first, last = (
        F.datediff(bound, F.lit(EPOCH_WEEK_START))
        for bound in ("first_start", "last_start")
    )
    week_starts = F.sequence(first - first % DAYS_PER_WEEK, last, F.lit(DAYS_PER_WEEK))
    week_start = F.col("week_day")
    weeks = entries.filter(first <= last).withColumn("week_day", F.explode(week_starts))
    weeks = weeks.select(
        *keys,
        *aggregators,
        week_start,
        (first - week_start).alias("first"),
        (last - week_start).alias("last"),
    )

    window_conditions = [
        F.expr(f"first <= {day_offset} AND last >= {day_offset}")
        for day_offset in range(DAYS_PER_WEEK)
    ]

    def build_agg_array(name: str) -> Column:
        value = F.col(name)
        return F.array(
            *[
                aggregators[name].aggregate(F.when(cond, value))
                for cond in window_conditions
            ]
        ).alias(name)

    week = F.date_add(F.lit(EPOCH_WEEK_START), week_start).alias("week")
    return weeks.groupBy(*keys, week).agg(*map(build_agg_array, aggregators))


def explode_weeks(
    weeks: DataFrame, aggregators: Aggregators = RANGE_AGGREGATORS
) -> DataFrame:
    """Explode the output of ``aggregate_by_week`` into one row per non-empty window, with its ``start_date``."""
    day_offset = F.col("place")
    windows = weeks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    )
    window_values = {name: F.get(name, day_offset) for name in aggregators}
    windows = windows.withColumns(
        {"start_date": F.date_add("week", day_offset), **window_values}
    )
    return windows.filter(F.col("high").isNotNull()).drop("week", "place")


def aggregate_by_window(
    entries: DataFrame, aggregators: Aggregators = RANGE_AGGREGATORS
) -> DataFrame:
    """Aggregate the output of ``assign_windows`` by stock and ``start_date``."""
    return explode_weeks(aggregate_by_week(entries, aggregators), aggregators)


def compute_window_ranges(quotes: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Compute the price range and ``tick_count`` per stock and non-empty window."""
    entries = assign_windows(quotes, rule).withColumn("tick_count", F.lit(1))
    return with_window_details(
        aggregate_by_window(entries, {**RANGE_AGGREGATORS, "tick_count": SUM}), rule
    )


def with_window_details(windows: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Add ``end_date`` and ``high_low_diff``, derived from ``start_date``, ``low`` and ``high``."""
    return windows.withColumns(
        {"end_date": rule.end_date(), "high_low_diff": relative_range()}
    )


def filter_anomalous_windows(windows: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Add ``end_date`` and ``high_low_diff``, and keep the windows that exceed the rule's threshold."""
    return with_window_details(windows, rule).filter(
        rule.exceeded_by(F.col("high_low_diff"))
    )


def detect_anomalous_windows(quotes: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Find each stock's anomalous windows using all quotes, including late arrivals."""
    return filter_anomalous_windows(
        aggregate_by_window(assign_windows(quotes, rule)), rule
    )


def explode_date_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each row into one per ``trade_date`` from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
    return ranges.withColumn(
        "trade_date", F.explode(F.sequence("start_date", F.date_sub("end_date", 1)))
    )


def merge_anomaly_episodes(quotes: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Merge each stock's overlapping anomalous windows into episodes, with the first dates of their low and high."""
    start_window = Window.partitionBy("stock").orderBy("start_date")
    overlaps_previous = F.col("start_date") < F.lag("end_date").over(start_window)
    episodes = (
        detect_anomalous_windows(quotes, rule)
        .withColumn("opens", F.when(overlaps_previous, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(start_window))
        .groupBy("stock", "episode")
        .agg(
            *build_agg_exprs({"start_date": MIN, "end_date": MAX}),
            F.count("*").alias("window_count"),
            *build_agg_exprs(RANGE_AGGREGATORS),
        )
        .drop("episode")
    )
    episode_quotes = join_lookup(
        quotes, materialize(explode_date_ranges(episodes)), ["stock", "trade_date"]
    )
    trade_date = F.col("trade_date")
    extreme_dates = [
        F.min(F.when(F.col(f"{bound}_price") == F.col(bound), trade_date)).alias(
            f"{bound}_date"
        )
        for bound in RANGE_AGGREGATORS
    ]
    return episode_quotes.groupBy(*episodes.columns).agg(*extreme_dates)
