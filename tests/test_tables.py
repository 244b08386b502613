"""Tests for table sinks, exactly-once file ingestion, and scratch space."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapewatch import jobs
from tapewatch.functions.folds import MAX, SUM
from tapewatch.sinks import filesystem, tables
from tapewatch.sinks.scratch import create_scratch_folder, scratch_scope
from tapewatch.sinks.tables import BatchTable, KeyedTable, ReplacedTable, SnapshotTable
from tapewatch.sources.topics import FolderTopic
from tests.archives import make_edge_case_tables, write_archive
from tests.compare import assert_matches_reference_sql, collect_sorted


def test_batch_write_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        BatchTable(spark, str(tmp_path)).write(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert collect_sorted(BatchTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_failed_overwrite_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.write(spark.range(5, 6))
    assert collect_sorted(table.read()) == [(5,)]


def test_plain_parquet_read_returns_only_last_successful_overwrite(spark, tmp_path):
    table = ReplacedTable(spark, str(tmp_path))
    for start in (0, 5):
        table.write(spark.range(start, start + 1))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "id") == [(5,)]


def test_expiring_table_deletes_compacted_folders_but_retains_previous_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    increment_df = spark.range(1, 2).select("id", F.col("id").alias("total"))
    KeyedTable(spark, str(tmp_path), ["id"], expiring=True).merge(
        increment_df, {"total": SUM}, 0
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], expiring=True)
    for batch_id in [1, 2, 3, 3, 4, 4, 5, 6, 7, 8]:
        assert collect_sorted(
            table.merge(increment_df, {"total": SUM}, batch_id), "total"
        ) == [(batch_id + 1,)]
    assert {file.parent.name for file in tmp_path.rglob("*.parquet")} == {
        "batch=0",
        "0-7",
        "batch=8",
    }


def test_read_near_skips_data_between_distant_dates(
    spark, configured, no_broadcast, tmp_path
):
    day = F.date_add(F.lit(date(1960, 1, 1)), (F.col("id") / 50).cast("int")).alias(
        "day"
    )
    history_df = spark.range(1_000_000).select("id", day)
    table = KeyedTable(spark, str(tmp_path), ["id", "day"], period="day")
    table.write(history_df)
    with configured({"spark.sql.adaptive.enabled": "false"}):
        nearby_df = table.read_near(history_df.filter("id IN (0, 999999)"), before=1)
        assert len(nearby_df.collect()) == 100
    scan = nearby_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_compaction_preserves_merges_and_reduces_folders_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), ["day"], period="day")
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        partials_df = spark.range(batch_id, batch_id + 1).select(
            F.lit(date(1969, 12, 29 + batch_id % 3)).alias("day"),
            F.col("id").alias("total"),
            F.col("id").alias("most"),
        )
        table.merge(
            partials_df.filter("total != 4"), {"total": SUM, "most": MAX}, batch_id
        )
    assert collect_sorted(table.read(), "total", "most", "batch_id") == [
        (1, 1, 1),
        (7, 5, 5),
        (9, 6, 6),
    ]
    assert collect_sorted(table.read(before=3), "total") == [(0,), (1,), (2,)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "0-3",
        "4-5",
        "batch=6",
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "20k", "-1"])
def test_merge_and_insert_match_existing_keys_at_any_broadcast_threshold(
    spark, configured, tmp_path, broadcast_limit
):
    def make_totals_df(start, end):
        day = F.date_add(F.lit(date(1969, 12, 1)), (F.col("id") % 90).cast("int"))
        return spark.range(start, end, numPartitions=1).select(
            "id", day.alias("day"), F.col("id").alias("total")
        )

    table = KeyedTable(spark, str(tmp_path), ["id", "day"], period="day")
    table.write(make_totals_df(0, 50_000))
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_sorted(
            table.merge(make_totals_df(49_999, 50_001), {"total": SUM}, 1), "total"
        ) == [(50_000,), (99_998,)]
        assert collect_sorted(
            table.insert(make_totals_df(49_998, 50_002), 2), "id"
        ) == [(50_001,)]
        assert collect_sorted(table.read().agg(F.count("*"), F.sum("total"))) == [
            (50_002, sum(range(50_002)) + 49_999)
        ]


def test_version_column_takes_precedence_over_batch_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by="id")
    for version in (7, 3):
        table.write(spark.range(version, version + 1).withColumn("key", F.lit("k")))
    assert collect_sorted(table.read(), "key", "id") == [("k", 7)]


@pytest.mark.parametrize(
    "name", ["backfill_monthly_summary", "backfill_price_anomalies", "enriched_ticks"]
)
def test_backfill_rerun_overwrites_existing_rows(
    spark, sample_archive, odd_archive, tmp_path, name
):
    for archive in (sample_archive, odd_archive):
        getattr(jobs, name)(spark, archive, str(tmp_path))
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path)).drop("batch"), name, odd_archive
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_quote_files",
        "quarantine_quote_lines",
        "merge_delivery_into_monthly",
        "upsert_daily_quotes",
    ],
)
def test_overlapping_deliveries_ingest_each_file_once(
    spark, odd_archive, tmp_path, name
):
    edge_case_tables = make_edge_case_tables()
    initial_lines = [
        row for row in edge_case_tables["quote_lines"] if row["file_name"] == "m.csv"
    ]
    first_delivery = write_archive(
        tmp_path / "early", ticks=edge_case_tables["ticks"], quote_lines=initial_lines
    )
    destination = str(tmp_path / "table")
    for archive in (first_delivery, odd_archive, odd_archive):
        result = getattr(jobs, name)(spark, archive, destination)
    assert_matches_reference_sql(result, name, odd_archive)
    files_with_data = {
        (row["file_name"],)
        for row in edge_case_tables["quote_lines"]
        if row["line_no"] > 1
    }
    assert collect_sorted(BatchTable(spark, destination).receipts()) == sorted(
        files_with_data
    )


def test_republishing_appends_only_new_files_and_continues_sequence(
    spark, odd_archive, tmp_path
):
    initial_lines = [
        row for row in make_edge_case_tables()["quote_lines"] if row["file_name"] < "c"
    ]
    for archive in (
        write_archive(tmp_path / "early", quote_lines=initial_lines),
        odd_archive,
        odd_archive,
    ):
        result = jobs.quote_files_to_topic(spark, archive, f"{tmp_path}/topic")
    assert_matches_reference_sql(result, "quote_files_to_topic", odd_archive)
    assert FolderTopic(spark, f"{tmp_path}/topic").batch_count() == 2


def test_symbol_directory_quarantines_malformed_lines(spark, odd_archive, tmp_path):
    jobs.symbol_directory(spark, odd_archive, str(tmp_path))
    malformed_lines = {
        line
        for (line,) in collect_sorted(
            SnapshotTable(spark, f"{tmp_path}/malformed").read(), "line"
        )
    }
    assert {
        None,
        "end of list",
        'N,DDD,"Unclosed,NORTH,N,100',
        "Y,,No Symbol,NORTH,N,100",
    } <= malformed_lines
    assert "Y,BBB,,,N,n/a" not in malformed_lines


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder != create_scratch_folder(spark)


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    before_scope = create_scratch_folder(spark)
    with scratch_scope():
        in_scope = create_scratch_folder(spark)
    after_scope = create_scratch_folder(spark)
    assert [
        filesystem.exists(spark, folder)
        for folder in (before_scope, in_scope, after_scope)
    ] == [True, False, True]


def test_removing_temporary_folder_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    filesystem.TemporaryFolder(spark, str(tmp_path)).remove()
    assert filesystem.list_folder(spark, str(tmp_path)) == ["kept"]
