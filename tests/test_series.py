"""Check that the closed-form daily indicators match their iterative definitions."""

import random
import statistics
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tapewatch.operators.series import (
    detect_price_adjustments,
    compute_sigma_clipped_baselines,
    with_exponential_moving_avg,
    compute_trailing_ranges,
)
from tapewatch.scaling.sizes import estimate_size_bytes
from tests.compare import assert_same_rows, collect_sorted

FIRST = date(1965, 1, 1)


def make_ranges_df(spark, series: dict[str, list[float]]):
    rows = [
        (stock, FIRST + timedelta(days=day), value)
        for stock in series
        for day, value in enumerate(series[stock])
    ]
    return spark.createDataFrame(
        rows, "stock string, trade_date date, day_range double"
    )


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_exponential_moving_avg_matches_recurrence_across_many_blocks(spark, weight):
    rng = random.Random(1)
    values = [rng.choice([0.0, 1.0, rng.random()]) for _ in range(15_000)]
    expected = list(
        accumulate(
            values, lambda previous, value: weight * value + (1 - weight) * previous
        )
    )
    smoothed = collect_sorted(
        with_exponential_moving_avg(make_ranges_df(spark, {"A": values}), weight),
        "trade_date",
        "smoothed",
    )
    assert [value for _, value in smoothed] == pytest.approx(expected, rel=1e-11)


@pytest.mark.parametrize("deviations", [1.5, 3])
def test_single_pass_sigma_clipping_matches_iterative_clipping(spark, deviations):
    rng = random.Random(2)
    series = {
        f"S{size}": [round(rng.paretovariate(1.2) / 1000, 4) for _ in range(size)]
        for size in range(1, 150, 3)
    }
    series["EQUAL"] = [0.1] * 30
    series["EQUAL_BUT_ONE"] = [0.1] * 30 + [0.9]

    expected = []
    for stock, values in series.items():
        inliers = values
        while len(set(inliers)) > 1 and max(inliers) > (
            bound := statistics.mean(inliers) + deviations * statistics.stdev(inliers)
        ):
            inliers = [value for value in inliers if value <= bound]
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (
                stock,
                len(inliers),
                len(values) - len(inliers),
                statistics.mean(inliers),
                stddev,
            )
        )
    assert_same_rows(
        collect_sorted(
            compute_sigma_clipped_baselines(make_ranges_df(spark, series), deviations)
        ),
        expected,
    )


@pytest.mark.parametrize("span", [1, 10])
def test_blockwise_trailing_ranges_match_sliding_window(spark, span):
    rng = random.Random(3)
    rows = [
        (
            "A",
            date(1969, 11, 1) + timedelta(days=day),
            float(rng.randint(1, 4)),
            float(rng.randint(5, 9)),
        )
        for day in sorted(rng.sample(range(200), 60))
    ]
    expected = []
    for _, trade_date, _, _ in rows:
        window_rows = [row for row in rows if 0 <= (trade_date - row[1]).days < span]
        _, high_date, _, high = max(window_rows, key=lambda row: row[3])
        expected.append(
            (
                trade_date,
                min(row[2] for row in window_rows),
                high,
                high_date,
                high_date == trade_date and len(window_rows) > 1,
            )
        )
    daily_df = spark.createDataFrame(
        rows, "stock string, trade_date date, low double, high double"
    )
    ranges_df = compute_trailing_ranges(daily_df, span)
    assert (
        collect_sorted(
            ranges_df, "trade_date", "low", "high", "high_date", "is_new_high"
        )
        == expected
    )


def test_trailing_range_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch
):
    def make_parquet_df(num_stocks: int):
        daily_df = spark.range(num_stocks * 50, numPartitions=1).selectExpr(
            "string(id div 50) AS stock",
            "date_from_unix_date(int(id % 50)) AS trade_date",
            "rand(1) low",
            "1d high",
        )
        daily_df.write.parquet(str(tmp_path / str(num_stocks)))
        return spark.read.parquet(str(tmp_path / str(num_stocks)))

    def get_max_partition_rows(daily_df) -> int:
        counts_df = (
            compute_trailing_ranges(daily_df, 10)
            .groupBy(F.spark_partition_id())
            .agg(F.count("high_date"))
        )
        return max(count for _, count in counts_df.collect())

    small_df = make_parquet_df(1_000)
    large_df = make_parquet_df(5_000)
    task_bytes = estimate_size_bytes(small_df) // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "tapewatch.operators.series.TRAILING_TASK_BYTES", task_bytes, raising=False
    )
    assert (
        get_max_partition_rows(large_df)
        < 2 * small_df.count() / spark.sparkContext.defaultParallelism
    )


def test_price_adjustments_include_splits_and_exclude_transient_spikes(spark):
    closes = {
        "SPLIT": [40, 40, 10, 10],
        "REVERSE": [1, 1, 0, 5, 5],
        "MISPRINT": [10, 10, 90, 10, 10],
        "NEW": [9, 9, 3],
    }
    rows = [
        (stock, FIRST + timedelta(days=day), float(close), 10.0)
        for stock in closes
        for day, close in enumerate(closes[stock])
    ]
    quotes_df = spark.createDataFrame(
        rows, "stock string, trade_date date, close_price double, adj_close double"
    )
    adjustments = collect_sorted(
        detect_price_adjustments(quotes_df, 1.2), "stock", "trade_date", "ratio"
    )
    assert adjustments == [
        ("REVERSE", date(1965, 1, 4), 0.2),
        ("SPLIT", date(1965, 1, 3), 4.0),
    ]
