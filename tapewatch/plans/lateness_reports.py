"""Reports that simulate how the anomaly stream processes each archived tick, in arrival order."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.dates import FIRST_DATE
from tapewatch.functions.folds import MAX, MIN
from tapewatch.functions.prices import RANGE_AGGREGATORS, relative_range
from tapewatch.operators.lateness import (
    window_close_delays,
    get_first_arrivals,
    first_open_window_start,
    with_days_late,
    with_stream_date,
)
from tapewatch.operators.symbols import filter_listed_stocks
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    AnomalyRule,
    aggregate_by_window,
    filter_anomalous_windows,
    assign_windows,
    compute_window_ranges,
    explode_date_ranges,
)
from tapewatch.plans.inputs import read_names, read_raw_ticks, read_ticks
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import cumulative_aggregates, with_preceding_aggregates
from tapewatch.sinks.scratch import materialize


def _compute_tick_lateness(
    spark: SparkSession, data_dir: str, delays: Iterable[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid ticks of listed stocks with ``days_late``, and each feed's first arrivals.

    Other ticks do not advance stream time.
    """
    raw_ticks = read_raw_ticks(spark, data_dir)
    ticks = filter_listed_stocks(
        read_ticks(spark, data_dir), read_names(spark, data_dir), keys_like=raw_ticks
    )
    arrivals = materialize(get_first_arrivals(ticks, "tick_id"))
    return (
        with_days_late(ticks, arrivals, "tick_id", delays, keys_like=raw_ticks),
        arrivals,
    )


def late_window_audit(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """List each (quote, window) pair that the anomaly stream drops because the window has already closed."""
    ticks, arrivals = _compute_tick_lateness(spark, data_dir, window_close_delays(rule))
    late_ticks = ticks.filter(first_open_window_start(rule) > rule.first_start())
    late_ticks = with_stream_date(
        late_ticks, arrivals, "tick_id", keys_like=read_raw_ticks(spark, data_dir)
    )
    missed_starts = F.sequence(
        rule.first_start(), F.date_sub(first_open_window_start(rule), 1)
    )
    missed_windows = late_ticks.withColumn("start_date", F.explode(missed_starts))
    end_date = rule.end_date().alias("end_date")
    return missed_windows.select(
        "tick_id",
        "feed_id",
        "stock",
        "trade_date",
        "start_date",
        end_date,
        "stream_date",
    )


def grace_period_sweep(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    grace_periods: Sequence[int] = (0, 1, 3, 7, 30),
) -> DataFrame:
    """Count the late quotes that the anomaly stream would drop under each grace period."""
    delays = [
        delay
        for days in grace_periods
        for delay in window_close_delays(replace(rule, grace_days=days))
    ]
    ticks, _ = _compute_tick_lateness(spark, data_dir, delays)
    windows_per_tick = F.least(
        F.lit(rule.window_days), F.datediff("trade_date", F.lit(FIRST_DATE)) + 1
    )
    lateness_counts = ticks.groupBy(
        "days_late", windows_per_tick.alias("windows")
    ).count()

    def build_metrics(grace_days: int):
        open_windows = F.greatest(
            F.lit(0), rule.window_days + grace_days - F.col("days_late")
        )
        missed_windows = F.greatest(F.lit(0), F.col("windows") - open_windows)
        tick_metrics = {
            "tick_count": F.lit(1),
            "missed_windows": missed_windows,
            "affected_ticks": (missed_windows > 0).cast("int"),
            "lost_ticks": (open_windows == 0).cast("int"),
        }
        totals = [
            F.zeroifnull(F.sum(value * F.col("count"))).alias(name)
            for name, value in tick_metrics.items()
        ]
        return F.struct(F.lit(grace_days).alias("grace_days"), *totals)

    return lateness_counts.agg(
        F.array(*map(build_metrics, grace_periods)).alias("outcomes")
    ).select(F.inline("outcomes"))


def anomalies_changed_by_late_ticks(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Reconcile stream with batch: list the anomalies that the stream missed or understated due to late quotes."""
    ticks, _ = _compute_tick_lateness(spark, data_dir, window_close_delays(rule))
    first_open_start = first_open_window_start(rule)
    # Explode each quote into two rows: one for the windows already closed on arrival, and one for those still open.
    on_time = F.col("on_time")
    exploded = assign_windows(ticks, rule).withColumn(
        "on_time", F.explode(F.lit([False, True]))
    )
    windowed_ticks = exploded.withColumns(
        {
            "first_start": F.when(on_time, first_open_start).otherwise(
                F.col("first_start")
            ),
            "last_start": F.when(on_time, F.col("last_start")).otherwise(
                F.date_sub(first_open_start, 1)
            ),
            **{
                f"stream_{bound}": F.when(on_time, F.col(bound))
                for bound in RANGE_AGGREGATORS
            },
        }
    )
    windows = aggregate_by_window(
        windowed_ticks, {**RANGE_AGGREGATORS, "stream_low": MIN, "stream_high": MAX}
    )
    windows = windows.select(
        "stock", "start_date", "low", "high", "stream_low", "stream_high"
    )
    ranges_match = F.col("stream_low").eqNullSafe(F.col("low")) & F.col(
        "stream_high"
    ).eqNullSafe(F.col("high"))
    effect = F.when(
        rule.exceeded_by(relative_range("stream_low", "stream_high")), "understated"
    ).otherwise("missed")
    return windows.filter(
        rule.exceeded_by(relative_range()) & ~ranges_match
    ).withColumn("effect", effect)


def anomaly_update_log(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Build the full alert changelog: each quote after which an open window is anomalous, with the first one flagged.

    Few windows ever become anomalous, so candidates are found by aggregation first and only their quotes are sorted.
    """
    candidates = compute_window_ranges(read_ticks(spark, data_dir), rule).filter(
        rule.reached_by(F.col("high_low_diff"))
    )
    start_dates = F.collect_list("start_date").alias("start_dates")
    candidate_days = materialize(
        explode_date_ranges(candidates).groupBy("stock", "trade_date").agg(start_dates)
    )

    ticks, _ = _compute_tick_lateness(spark, data_dir, window_close_delays(rule))
    windowed_ticks = materialize(
        join_lookup(
            ticks,
            candidate_days,
            ["stock", "trade_date"],
            keys_like=read_raw_ticks(spark, data_dir),
        )
        .withColumn("start_date", F.explode("start_dates"))
        .filter(F.col("start_date") >= first_open_window_start(rule))
        .select(
            "tick_id",
            "stock",
            "start_date",
            F.col("low_price").alias("low"),
            F.col("high_price").alias("high"),
        )
    )
    running_ranges = with_preceding_aggregates(
        windowed_ticks, ["stock", "start_date"], "tick_id", RANGE_AGGREGATORS
    ).withColumns(cumulative_aggregates(RANGE_AGGREGATORS))
    is_first = ~rule.exceeded_by(
        relative_range("earlier_low", "earlier_high")
    ).eqNullSafe(True)
    return filter_anomalous_windows(running_ranges, rule).select(
        "tick_id",
        "stock",
        "start_date",
        "end_date",
        "low",
        "high",
        "high_low_diff",
        is_first.alias("is_first"),
    )
