"""Tests for resuming streams after a rename, a new listing and more quotes are appended. All data is synthetic."""

from datetime import date

import pytest

from tapewatch import jobs
from tapewatch.sources.archive import SCHEMAS
from tapewatch.sources.topics import MONTHLY_TOPIC, FolderTopic
from tests.archives import (
    make_file_rows,
    assign_arrival_ids,
    quote_line,
    make_tick,
    write_archive,
)
from tests.compare import collect_sorted

FIRST = (
    ["Y,A,Old", "Y,C,Calm"],
    [
        make_tick("A", "2020-01-10", 10.0, 10.0),
        make_tick("B", "2020-01-10", 1.0, 10.0),
        make_tick("C", "2020-01-10"),
    ],
)
SECOND = (
    ["Y,A,New", "Y,B,Listed", "Y,C,Still"],
    [make_tick("A", "2020-01-11", 5.0, 5.0)],
)
NAMES_ONLY_DELIVERY = (SECOND[0], [])


@pytest.fixture
def resumed(spark, tmp_path):
    """Provide a runner that reruns a job on the same destination after each delivery and returns the last result."""

    def run_incrementally(job_name, deliveries=(FIRST, SECOND)):
        for index, (symbols, ticks) in enumerate(deliveries):
            lines_by_table = {
                "symbol_lines": symbols,
                "quote_lines": list(map(quote_line, ticks)),
            }
            tables = {
                table: make_file_rows(f"{index}.csv", lines)
                for table, lines in lines_by_table.items()
                if lines
            }
            tables = {
                table: assign_ids_for_delivery(rows, "line_id", index)
                for table, rows in tables.items()
            }
            tables |= (
                {"ticks": assign_ids_for_delivery(ticks, "tick_id", index)}
                if ticks
                else {}
            )
            write_archive(tmp_path / f"delivery{index}", **tables)
            for table in SCHEMAS if index == 0 else tables:
                (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
                (tmp_path / f"delivery{index}/{table}.parquet").rename(
                    tmp_path / f"{table}.parquet/{index} a.parquet"
                )
            result_df = getattr(jobs, job_name)(
                spark, str(tmp_path), destination=f"{tmp_path}/state"
            )
        return result_df

    return run_incrementally


def assign_ids_for_delivery(
    rows: list[dict], id_column: str, delivery_index: int
) -> list[dict]:
    return [
        {**row, id_column: row[id_column] + 1_000 * delivery_index}
        for row in assign_arrival_ids(rows, id_column)
    ]


def test_monthly_summary_uses_current_names_and_includes_pre_listing_quotes(
    spark, resumed, tmp_path
):
    months = collect_sorted(
        resumed("stream_monthly_summary"), "record_key", "volume_sum"
    )
    assert months == [
        ("2020-01;A;New", 200.0),
        ("2020-01;B;Listed", 100.0),
        ("2020-01;C;Still", 100.0),
    ]
    published = collect_sorted(
        FolderTopic(spark, f"{tmp_path}/state/{MONTHLY_TOPIC}").read(),
        "batch",
        "record_key",
    )
    assert published == [
        (0, "2020-01;A;Old"),
        (0, "2020-01;C;Calm"),
        *[(1, key) for key, _ in months],
    ]


def test_anomalies_span_renames_and_exclude_pre_listing_quotes(resumed):
    anomalies = collect_sorted(
        resumed("stream_price_anomalies"),
        "stock",
        "stock_name",
        "start_date",
        "high_low_diff",
    )
    assert anomalies == [
        ("A", "New", date(2020, 1, 9), 0.5),
        ("A", "New", date(2020, 1, 10), 0.5),
    ]


def test_monitor_keys_are_unique_and_use_current_names(resumed):
    assert collect_sorted(
        resumed("stream_monitor_app"), "record_key", "low", "high"
    ) == [
        ("2020-01;A;New", 5.0, 10.0),
        ("2020-01;B;Listed", 1.0, 10.0),
        ("2020-01;C;Still", 9.0, 10.0),
        ("A;New;2020-01-09;2020-01-12", 5.0, 10.0),
        ("A;New;2020-01-10;2020-01-13", 5.0, 10.0),
    ]


@pytest.mark.parametrize("name", ["stream_latest_quotes", "stream_monthly_summary"])
def test_name_updates_apply_without_new_quotes(resumed, name):
    stock_names = collect_sorted(
        resumed(name, [FIRST, NAMES_ONLY_DELIVERY]), "stock", "stock_name"
    )
    assert stock_names == [("A", "New"), ("B", "Listed"), ("C", "Still")]


def test_monthly_state_is_seeded_from_archive_only_once(resumed):
    months = collect_sorted(
        resumed("stream_seeded_monthly"), "record_key", "tick_count"
    )
    assert months == [
        ("2020-01;A;New", 3),
        ("2020-01;B;Listed", 2),
        ("2020-01;C;Still", 2),
    ]
