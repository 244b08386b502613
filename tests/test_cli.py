"""End-to-end CLI tests, from text files to the latest indexed documents. All quotes and names are synthetic."""

import json
import os
import signal
import threading
import time

import pytest

from tapewatch.cli import main
from tapewatch.sinks.tables import BatchTable
from tapewatch.sources.topics import (
    ANOMALY_TOPIC,
    MONTHLY_TOPIC,
    QUOTE_TOPIC,
    SYMBOL_TOPIC,
    FolderTopic,
)
from tests.archives import assign_arrival_ids, quote_line, make_tick, write_archive
from tests.compare import collect_sorted


def write_file_atomically(directory, name, *lines):
    """Write a header and the given lines atomically, so a streaming source never reads a partial file."""
    directory.mkdir(exist_ok=True)
    (directory / ".partial").write_text("\n".join(["header", *lines]) + "\n")
    (directory / ".partial").rename(directory / name)


def run_cli(*args):
    main([str(arg) for arg in args])


def test_pipeline_indexes_latest_documents_across_restarts(spark, tmp_path, capsys):
    symbols_dir, quotes_dir, topics_dir, state_dir = (
        tmp_path / name for name in ("symbols", "quotes", "topics", "state")
    )
    write_file_atomically(
        symbols_dir, "1.csv", "Y,AAA,Old Name,NORTH,N,100", "Y,AAA,Acme,NORTH,N,100"
    )
    run_cli("publish", symbols_dir, topics_dir, SYMBOL_TOPIC)

    lines_by_file = {
        "1.csv": [
            quote_line(make_tick("AAA", "2020-01-31", 9.0, 10.0)),
            "junk",
            quote_line(make_tick("ZZZ", "2020-03-01")),
        ],
        "2.csv": [
            quote_line(make_tick("AAA", "2020-02-01", 7.0, 8.0)),
            quote_line(make_tick("AAA", "2020-01-02", 1.0, 20.0)),
        ],
    }
    for name, lines in lines_by_file.items():
        write_file_atomically(quotes_dir, name, *lines)
        run_cli(
            "publish",
            quotes_dir,
            topics_dir,
            QUOTE_TOPIC,
            "--state",
            tmp_path / "published",
            "--files-per-batch",
            1,
        )
        run_cli("monitor", topics_dir, state_dir, "--window-days", 2, "--percent", 25)
    run_cli("index", topics_dir, state_dir)
    run_cli("newest", state_dir)

    output_rows = [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [row for row in output_rows if row and row[0].isdigit()] == [
        [
            "1",
            "2020-02;AAA;Acme",
            "2020",
            "02",
            "AAA",
            "Acme",
            "8.0",
            "7.0",
            "8.0",
            "100.0",
        ],
        [
            "2",
            "2020-01;AAA;Acme",
            "2020",
            "01",
            "AAA",
            "Acme",
            "15.0",
            "1.0",
            "20.0",
            "200.0",
        ],
        [
            "1",
            "AAA;Acme;2020-01-31;2020-02-02",
            "Acme",
            "2020-01-31",
            "2020-02-02",
            "7.0",
            "10.0",
            "0.3",
        ],
    ]


def test_live_monitor_ingests_new_files_and_stops_on_sigterm(spark, tmp_path):
    symbols_dir, quotes_dir, topics_dir = (
        tmp_path / name for name in ("symbols", "quotes", "topics")
    )
    write_file_atomically(symbols_dir, "1.csv", "Y,AAA,Acme")
    quotes_dir.mkdir()
    monitor_exited = threading.Event()

    def wait_for(condition):
        deadline = time.monotonic() + 180
        while (
            not (condition() or monitor_exited.wait(0.2))
            and time.monotonic() < deadline
        ):
            pass

    def write_quotes_then_send_sigterm():
        wait_for(lambda: len(spark.streams.active) == 4)
        write_file_atomically(
            quotes_dir, "1.csv", quote_line(make_tick("AAA", "2020-01-10", 1.0, 10.0))
        )
        wait_for(lambda: len(list(topics_dir.glob("a*/batch=*"))) == 2)
        if not monitor_exited.is_set():
            os.kill(os.getpid(), signal.SIGTERM)

    writer_thread = threading.Thread(target=write_quotes_then_send_sigterm)
    writer_thread.start()
    try:
        source_args = ("--symbol-files", symbols_dir, "--quote-files", quotes_dir)
        run_cli(
            "monitor",
            topics_dir,
            tmp_path / "state",
            *source_args,
            "--interval",
            "200 milliseconds",
        )
    finally:
        monitor_exited.set()
        writer_thread.join()

    assert spark.streams.active == []
    assert collect_sorted(
        FolderTopic(spark, f"{topics_dir}/{MONTHLY_TOPIC}").read(), "record_key"
    ) == [("2020-01;AAA;Acme",)]
    assert FolderTopic(spark, f"{topics_dir}/{ANOMALY_TOPIC}").read().count() == 3


def test_producer_and_seeded_monitor_merge_late_quote_into_archived_month(
    spark, tmp_path
):
    symbols_dir, quotes_dir, topics_dir, state_dir = (
        tmp_path / name for name in ("symbols", "quotes", "topics", "state")
    )
    archive = write_archive(
        tmp_path / "archive", ticks=assign_arrival_ids([make_tick("AAA", "2022-12-01")])
    )
    write_file_atomically(symbols_dir, "1.csv", "Y,AAA,Acme")
    write_file_atomically(
        quotes_dir,
        "1.csv",
        quote_line(make_tick("AAA", "2022-11-01")),
        quote_line(make_tick("AAA", "2022-12-30")),
    )
    for _ in range(2):
        run_cli(
            "produce",
            symbols_dir,
            quotes_dir,
            topics_dir,
            state_dir,
            "--quote-header-lines",
            2,
        )
        run_cli("monitor", topics_dir, state_dir, "--seed", archive)
    ((key, value),) = collect_sorted(
        FolderTopic(spark, f"{topics_dir}/{MONTHLY_TOPIC}").read(),
        "record_key",
        "record_value",
    )
    assert (key, json.loads(value)["volume_sum"]) == ("2022-12;AAA;Acme", 200.0)


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "delivered files"
    tables_dir = tmp_path / "tables"
    write_file_atomically(
        input_dir, "b.csv", quote_line(make_tick("FIRST", "2020-01-01")), "junk"
    )
    run_cli("load", input_dir, tables_dir)
    write_file_atomically(
        input_dir, "a.csv", quote_line(make_tick("SECOND", "2020-01-01"))
    )
    run_cli("load", input_dir, tables_dir)
    run_cli("load", input_dir, tables_dir)

    quotes = BatchTable(spark, f"{tables_dir}/quotes")
    assert [
        stock for _, stock in collect_sorted(quotes.read(), "line_id", "stock")
    ] == ["FIRST", "SECOND"]
    assert quotes.batch_count() == 2
    quarantine = BatchTable(spark, f"{tables_dir}/quarantine")
    assert collect_sorted(quarantine.read(), "line_no", "line", "reason") == [
        (3, "junk", "no_match")
    ]


def test_runs_named_job_with_custom_rule(spark, odd_archive, tmp_path):
    rule_args = ("--window-days", 5, "--percent", 90)
    run_cli(
        "run",
        "backfill_price_anomalies",
        odd_archive,
        *rule_args,
        "--output",
        tmp_path / "out",
    )
    anomalies = collect_sorted(
        spark.read.parquet(str(tmp_path / "out")),
        "start_date",
        "end_date",
        "high_low_diff",
    )
    assert anomalies and all(
        (end - start).days == 5 and high_low_diff > 0.9
        for start, end, high_low_diff in anomalies
    )
    with pytest.raises(SystemExit, match="takes no rule"):
        run_cli("run", "max_drawdown", odd_archive, "--percent", 90)
