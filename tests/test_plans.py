"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tapewatch import jobs


@pytest.fixture
def plan_of(spark, sample_archive, capsys):
    def explain(job_name: str) -> str:
        getattr(jobs, job_name)(spark, sample_archive).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_scan_pushes_down_validation_filter_and_prunes_columns(plan_of):
    plan = plan_of("hopping_window_ranges")
    assert (
        "GreaterThanOrEqual(trade_date,1960-01-01)"
        in re.search("PushedFilters: .*", plan)[0]
    )
    assert not re.search("ReadSchema: .*(tick_id|feed_id|received_at)", plan)


@pytest.mark.parametrize(
    "name", ["hopping_window_ranges", "split_adjusted_anomalies", "false_alarms"]
)
def test_windows_use_partial_aggregation_with_one_shuffle_and_no_sort(plan_of, name):
    plan = plan_of(name)
    assert [
        operators(plan, operator) for operator in ("HashAggregate", "Exchange", "Sort")
    ] == [2, 1, 0]


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_aftermath",
        "share_splits",
        "rolling_close_stats",
        "trailing_year_range",
        "max_drawdown",
        "smoothed_daily_range",
        "clipped_range_baseline",
        "month_over_month",
    ],
)
def test_series_jobs_aggregate_then_shuffle_once_by_stock(plan_of, name):
    partitionings = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", plan_of(name)
    )
    assert [keys.count("#") for keys in partitionings] == [2, 1]


def test_trailing_ranges_sort_twice_without_coalescing_partitions(plan_of):
    plan = plan_of("trailing_year_range")
    assert operators(plan, "Sort") == 2 and "REPARTITION_BY_NUM" in plan


def test_late_window_audit_does_not_shuffle_raw_ticks(plan_of):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan_of("late_window_audit"), re.MULTILINE
    )
    assert shuffle_inputs and not any(
        "tick_id" in columns for columns in shuffle_inputs
    )


def test_top_n_limits_apply_per_partition_before_shuffle(plan_of):
    assert operators(plan_of("monthly_volume_leaders"), "WindowGroupLimit") == 2
    assert operators(plan_of("newest_months"), "TakeOrderedAndProject") == 1


def test_record_value_is_parsed_once(plan_of):
    assert plan_of("newest_anomalies").count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "monthly_update_log",
        "late_window_audit",
        "file_delivery_report",
        "unlisted_stocks",
    ],
)
def test_name_lookup_respects_broadcast_threshold(plan_of, no_broadcast, name):
    assert operators(plan_of(name), "BroadcastExchange") == 0
