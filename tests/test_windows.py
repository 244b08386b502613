"""Tests for hopping windows, the anomaly rule, and late data handling."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tapewatch.functions.dates import FIRST_DATE
from tapewatch.operators.lateness import get_first_arrivals, on_time_entries
from tapewatch.operators.series import daily_ranges, compute_ranges_by_length
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    AnomalyRule,
    detect_anomalous_windows,
    merge_anomaly_episodes,
    aggregate_by_window,
    compute_window_ranges,
)
from tapewatch.sources.archive import SCHEMAS
from tests.archives import assign_arrival_ids, make_tick
from tests.compare import assert_same_rows, collect_sorted


def make_ticks_df(spark, *ticks):
    return spark.createDataFrame(assign_arrival_ids(list(ticks)), SCHEMAS["ticks"])


def test_windows_are_end_exclusive_and_never_start_before_1960(spark):
    windows_df = compute_window_ranges(
        make_ticks_df(
            spark, make_tick("A", "1960-01-02"), make_tick("B", "1970-01-01")
        ),
        DEFAULT_RULE,
    )
    assert collect_sorted(windows_df, "stock", "start_date", "end_date") == [
        ("A", date(1960, 1, 1), date(1960, 1, 4)),
        ("A", date(1960, 1, 2), date(1960, 1, 5)),
        ("B", date(1969, 12, 30), date(1970, 1, 2)),
        ("B", date(1969, 12, 31), date(1970, 1, 3)),
        ("B", date(1970, 1, 1), date(1970, 1, 4)),
    ]


@pytest.mark.parametrize("length", [1, 2, 7, 9, 45])
def test_windows_of_any_length_aggregate_only_quotes_in_range(spark, length):
    rng = random.Random(length)
    days = [
        FIRST_DATE + timedelta(days=rng.choice([0, 70, 3640]) + rng.randrange(25))
        for _ in range(90)
    ]
    ticks = [
        make_tick(rng.choice("AB"), day, rng.random(), 1 + rng.random()) for day in days
    ]
    prices_by_window = {}
    for row in ticks:
        for start in (
            row["trade_date"] - timedelta(days=offset) for offset in range(length)
        ):
            prices_by_window.setdefault((row["stock"], start), []).append(
                (row["low_price"], row["high_price"])
            )
    expected = [
        (
            stock,
            start,
            min(low for low, _ in prices),
            max(high for _, high in prices),
            len(prices),
        )
        for (stock, start), prices in prices_by_window.items()
        if start >= FIRST_DATE
    ]

    ticks_df = make_ticks_df(spark, *ticks)
    windows_df = compute_window_ranges(ticks_df, AnomalyRule(length))
    assert_same_rows(
        collect_sorted(windows_df, "stock", "start_date", "low", "high", "tick_count"),
        expected,
    )
    ranges_df = compute_ranges_by_length(
        daily_ranges(ticks_df), [4, length]
    ).withColumn("start", F.date_from_unix_date("start"))
    ranges_df = ranges_df.select(
        "stock", "start", f"low_{length}", f"high_{length}"
    ).dropna()
    assert_same_rows(collect_sorted(ranges_df), [row[:4] for row in expected])


def test_exact_threshold_and_zero_high_are_not_anomalies(spark):
    prices = {
        "AT": (60.0, 100.0),
        "ABOVE": (59.99, 100.0),
        "ZERO": (0.0, 0.0),
        "INVERTED": (5.0, 1.0),
    }
    ticks_df = make_ticks_df(
        spark,
        *[
            make_tick(stock, "2020-01-01", *price_range)
            for stock, price_range in prices.items()
        ],
    )
    assert collect_sorted(
        detect_anomalous_windows(ticks_df, AnomalyRule(window_days=1)), "stock"
    ) == [("ABOVE",)]


def test_adjacent_non_overlapping_windows_are_separate_episodes(spark):
    ticks_df = make_ticks_df(
        spark, *[make_tick("A", f"2020-01-{day}", 1.0, 10.0) for day in (10, 13, 15)]
    )
    assert collect_sorted(
        merge_anomaly_episodes(ticks_df, AnomalyRule(window_days=2)),
        "start_date",
        "end_date",
        "window_count",
    ) == [
        (date(2020, 1, 9), date(2020, 1, 12), 2),
        (date(2020, 1, 12), date(2020, 1, 17), 4),
    ]


@pytest.mark.parametrize(
    "settings", [{"window_days": 0}, {"percent": -1}, {"grace_days": -1}]
)
def test_anomaly_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        AnomalyRule(**settings)


@pytest.mark.parametrize(
    "rule", [AnomalyRule(1), AnomalyRule(3), AnomalyRule(7, grace_days=2)], ids=str
)
def test_late_data_handling_matches_sequential_processing_per_feed(spark, rule):
    rng = random.Random(rule.window_days)
    days = [
        FIRST_DATE + timedelta(days=max(0, i // 10 - rng.choice([0, 0, 1, 3, 9])))
        for i in range(400)
    ]
    ticks = [
        make_tick(rng.choice("AB"), day, rng.random(), 1 + rng.random()) for day in days
    ]
    ticks = [{**row, "feed_id": rng.choice([0, 0, 0, 1])} for row in ticks]

    stream_dates, expected = {}, {}
    for row in ticks:
        stream_date = stream_dates[row["feed_id"]] = max(
            row["trade_date"], stream_dates.get(row["feed_id"], date.min)
        )
        for start in (
            row["trade_date"] - timedelta(days=offset)
            for offset in range(rule.window_days)
        ):
            if (
                start >= FIRST_DATE
                and start + timedelta(days=rule.window_days + rule.grace_days)
                > stream_date
            ):
                low, high = expected.get((row["stock"], start), (9.0, 0.0))
                expected[row["stock"], start] = (
                    min(low, row["low_price"]),
                    max(high, row["high_price"]),
                )

    ticks_df = make_ticks_df(spark, *ticks)
    windows_df = aggregate_by_window(
        on_time_entries(
            ticks_df, get_first_arrivals(ticks_df, "tick_id"), "tick_id", rule
        )
    )
    actual = collect_sorted(windows_df, "stock", "start_date", "low", "high")
    assert_same_rows(actual, [(*key, *prices) for key, prices in expected.items()])
