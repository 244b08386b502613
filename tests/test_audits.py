"""Test audits and reports on small synthetic datasets whose results can be verified by hand."""

import json
from datetime import date, datetime, timedelta

from tapewatch import jobs
from tapewatch.operators.windows import AnomalyRule
from tests.archives import (
    START,
    make_file_rows,
    assign_arrival_ids,
    quote_line,
    make_tick,
    write_archive,
)
from tests.compare import assert_same_rows, collect_sorted

ONE_DAY_RULE = AnomalyRule(window_days=1)
LISTED_SYMBOL_LINES = assign_arrival_ids(
    make_file_rows("symbols.csv", ["Y,A,Acme"]), "line_id"
)


def day(day_of_month: int) -> date:
    return date(2021, 1, day_of_month)


def test_feed_health_advances_event_time_only_for_listed_stocks_and_reports_stale_feeds(
    spark, tmp_path
):
    ticks = [
        make_tick("A", day(1)),
        make_tick("A", day(1), feed_id=1),
        make_tick("UNLISTED", "2021-06-01", received_at=datetime(2021, 1, 2)),
        make_tick("A", day(30), -1.0, received_at=datetime(2021, 1, 2)),
        make_tick("A", day(24), received_at=datetime(2021, 1, 26)),
    ]
    archive = write_archive(
        tmp_path, ticks=assign_arrival_ids(ticks), symbol_lines=LISTED_SYMBOL_LINES
    )
    assert collect_sorted(jobs.feed_health(spark, archive)) == [
        (0, day(1), 1, 0, day(1), None, None, 0),
        (0, day(2), 2, 1, day(1), 0, 0, 1),
        (0, day(26), 1, 0, day(24), 23, 23, 2),
        (1, day(1), 1, 0, day(1), None, None, 0),
        (1, day(26), 0, 0, day(1), 25, 0, 25),
    ]


def test_price_overflowing_double_is_not_flagged_as_anomaly(spark, tmp_path):
    lines = [
        quote_line(make_tick("A", day(1), high_price="9" * 400)),
        quote_line(make_tick("A", day(2), 1.0)),
    ]
    archive = write_archive(
        tmp_path,
        quote_lines=assign_arrival_ids(make_file_rows("a.csv", lines), "line_id"),
        symbol_lines=LISTED_SYMBOL_LINES,
    )
    assert collect_sorted(
        jobs.stream_price_anomalies(spark, archive, rule=ONE_DAY_RULE),
        "start_date",
        "high_low_diff",
    ) == [(day(2), 0.9)]


def test_share_split_requires_two_quotes_before_and_after(spark, tmp_path):
    closes = {
        "SECOND": [20, 10, 10, 10],
        "THIRD": [20, 20, 10, 10],
        "LAST": [20, 20, 20, 10],
    }
    ticks = [
        make_tick(stock, day(day_of_month), 1.0, float(close), adj_close=10.0)
        for stock, series in closes.items()
        for day_of_month, close in enumerate(series, start=1)
    ]
    splits_df = jobs.share_splits(
        spark, write_archive(tmp_path, ticks=assign_arrival_ids(ticks))
    )
    assert collect_sorted(splits_df) == [("THIRD", day(3), 2.0, "split")]


def test_relative_anomalies_use_per_stock_baseline_range(spark, tmp_path):
    lows = {"CALM": [99, 99, 99, 90, 50], "WILD": [70, 70, 70, 70, 50]}
    ticks = [
        make_tick(stock, day(day_of_month), float(low), 100.0)
        for stock in lows
        for day_of_month, low in enumerate(lows[stock], 1)
    ]
    anomalies_df = jobs.relative_anomalies(
        spark,
        write_archive(tmp_path, ticks=assign_arrival_ids(ticks)),
        rule=ONE_DAY_RULE,
    )
    expected = [
        ("CALM", day(4), day(5), 0.1, 0.01, False),
        ("CALM", day(5), day(6), 0.5, 0.01, True),
    ]
    assert_same_rows(collect_sorted(anomalies_df), expected)


def test_anomalies_caused_only_by_bad_quotes_are_false_alarms(spark, tmp_path):
    ticks_with_outlier = [
        make_tick("A", day(1)),
        make_tick("A", day(1), high_price=1_000.0),
    ]
    inconsistent_tick = make_tick("A", day(2), 1.0, close_price=11.0)
    valid_tick = make_tick("A", day(3), 5.0)
    archive = write_archive(
        tmp_path,
        ticks=assign_arrival_ids([*ticks_with_outlier, inconsistent_tick, valid_tick]),
    )
    expected = [("A", day(1), day(2), 0.991, 0.1), ("A", day(2), day(3), 0.9, None)]
    assert_same_rows(
        collect_sorted(jobs.false_alarms(spark, archive, rule=ONE_DAY_RULE)), expected
    )


def test_each_invalid_record_is_reported_once_with_its_defect(spark, tmp_path):
    period = {"start_date": "2020-01-01", "end_date": "2020-01-04"}
    key = "A;Acme;2020-01-01;2020-01-04"
    value = json.dumps(
        {**period, "low": 1, "high": 2, "high_low_diff": 0.5, "stock_name": "Acme"}
    )
    messages = [
        (key, value),
        (None, value),
        (key, value[:-5]),
        (key.replace("Acme", "Other"), value),
    ]
    records = [
        {
            "record_id": record_id,
            "published_at": START + timedelta(record_id),
            "record_key": key,
            "record_value": value,
        }
        for record_id, (key, value) in enumerate(messages)
    ]
    defects_df = jobs.record_defects(
        spark, write_archive(tmp_path, anomaly_records=[*records, records[2]])
    )
    assert collect_sorted(defects_df, "record_id", "defect") == [
        (1, "no_key"),
        (2, "bad_value"),
        (3, "key_mismatch"),
    ]
