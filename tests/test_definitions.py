"""Test that every job with an exact result matches its reference SQL query."""

from datetime import date

import pytest

from tapewatch import jobs
from tapewatch.definitions import list_sql_jobs
from tapewatch.sources.archive import read_table
from tests.archives import (
    assign_arrival_ids,
    make_edge_case_tables,
    make_tick,
    write_archive,
)
from tests.compare import assert_matches_reference_sql


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_sample_archive(spark, sample_archive, name):
    assert (
        assert_matches_reference_sql(
            getattr(jobs, name)(spark, sample_archive), name, sample_archive
        )
        > 0
    )


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_edge_cases_in_non_utc_time_zone_without_broadcast(
    spark, odd_archive, configured, no_broadcast, name
):
    with configured({"spark.sql.session.timeZone": "Europe/Warsaw"}):
        assert (
            assert_matches_reference_sql(
                getattr(jobs, name)(spark, odd_archive), name, odd_archive
            )
            > 0
        )


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_handles_empty_tables(spark, empty_archive, name):
    result_df = getattr(jobs, name)(spark, empty_archive)
    if name in list_sql_jobs():
        assert_matches_reference_sql(result_df, name, empty_archive)
    else:
        assert result_df.isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "backfill_price_anomalies",
        "stream_latest_quotes",
        "stream_closed_anomalies",
        "stream_monthly_resume",
    ],
)
def test_job_matches_sql_on_ticks_partitioned_by_stock(spark, tmp_path, name):
    stock_days = [
        (stock, date(2020, 1, day)) for day in range(1, 21) for stock in ("AAA", "BBB")
    ]
    ticks = assign_arrival_ids(
        [make_tick(stock, day, low=float(day.day % 7 + 3)) for stock, day in stock_days]
    )
    unpartitioned_archive = write_archive(
        tmp_path / "plain",
        ticks=ticks,
        symbol_lines=make_edge_case_tables()["symbol_lines"],
    )
    read_table(spark, unpartitioned_archive, "ticks").write.partitionBy(
        "stock"
    ).parquet(f"{tmp_path}/ticks.parquet")
    read_table(spark, unpartitioned_archive, "symbol_lines").write.parquet(
        f"{tmp_path}/symbol_lines.parquet"
    )
    assert (
        assert_matches_reference_sql(
            getattr(jobs, name)(spark, str(tmp_path)), name, unpartitioned_archive
        )
        > 0
    )
