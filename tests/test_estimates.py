"""Check that the approximate reports stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tapewatch import jobs
from tapewatch.sinks.tables import SnapshotTable
from tests.archives import (
    assign_arrival_ids,
    make_edge_case_tables,
    make_tick,
    write_archive,
)
from tests.compare import query_archive, collect_sorted


@pytest.fixture(scope="module")
def crowded_archive(tmp_path_factory):
    """One month with far more stocks than sketch counters or registers, and a few near the heavy-hitter threshold."""
    counts = {
        "FLOOD": 20_000,
        "HEAVY": 620,
        "LIGHT": 300,
        **{f"S{i}": 1 for i in range(40_000)},
    }
    stocks = [stock for stock, count in counts.items() for _ in range(count)]
    ticks = [
        make_tick(stock, f"2020-01-{10 + i % 3}", 1 + i % 997 / 200)
        for i, stock in enumerate(stocks)
    ]
    return write_archive(
        tmp_path_factory.mktemp("crowded"),
        ticks=assign_arrival_ids(ticks[::2] + ticks[1::2]),
    )


@pytest.fixture(params=["odd_archive", "crowded_archive", "sample_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_approx_active_stocks_within_error_bounds(spark, archive, tmp_path):
    periods_expr = "unnest([trade_date::VARCHAR, strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all'])"
    counts_sql = f"SELECT p, count(*), count(DISTINCT stock) FROM (SELECT *, {periods_expr} AS p FROM valid_ticks) GROUP BY p"
    exact = sorted(query_archive(archive, counts_sql))
    estimated = collect_sorted(jobs.approx_active_stocks(spark, archive, str(tmp_path)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])
        for actual, expected in zip(estimated, exact)
    )
    assert SnapshotTable(spark, str(tmp_path)).read().count() == sum(
        len(period) == 10 for period, _, _ in exact
    )


def test_approx_range_quantiles_within_rank_error_bounds(spark, archive):
    ranges_sql = "SELECT strftime(start_date, '%Y'), list_sort(list(high_low_diff)) FROM windows WHERE high > 0 GROUP BY 1"
    values = dict(query_archive(archive, ranges_sql))
    estimated = collect_sorted(jobs.approx_range_quantiles(spark, archive))
    assert [row[:2] for row in estimated] == [
        (year, rank) for year in sorted(values) for rank in (500, 900, 990, 999)
    ]
    for year, per_mille, count, estimate in estimated:
        min_rank = bisect_left(values[year], estimate) + 1
        max_rank = bisect_right(values[year], estimate)
        assert count == len(values[year]) and min_rank <= max_rank
        assert (
            min_rank - 0.0005 * count - 1
            <= count * per_mille / 1000
            <= max_rank + 0.0005 * count + 1
        )
    assert estimated == sorted(estimated, key=lambda row: (row[0], row[3]))


def test_approx_heavy_stocks_within_error_bounds(spark, archive):
    counts_sql = "SELECT year, month, stock, tick_count, sum(tick_count) OVER (PARTITION BY year, month) FROM stock_months"
    exact = {
        row[:3]: (row[3], int(row[4])) for row in query_archive(archive, counts_sql)
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted(jobs.approx_heavy_stocks(spark, archive))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (month_ticks, estimate) in estimated.items():
        count, total = exact[key]
        assert month_ticks == total and count >= 0.005 * total >= abs(estimate - count)


@pytest.fixture(scope="module")
def archive_with_twins(tmp_path_factory):
    """The edge-case ticks, plus three copies each of two stocks with scaled adjusted closes."""
    ticks = sorted(make_edge_case_tables()["ticks"], key=lambda row: row["tick_id"])
    source_ticks = [
        row
        for row in ticks
        if row["stock"] in ("AAA", "HOT") and row["adj_close"] is not None
    ]
    scaled_ticks = [
        {
            **row,
            "stock": f"{row['stock']}{scale}",
            "adj_close": scale * row["adj_close"],
        }
        for scale in (2, 3, 5)
        for row in source_ticks
    ]
    return write_archive(
        tmp_path_factory.mktemp("twins"), ticks=assign_arrival_ids(ticks + scaled_ticks)
    )


@pytest.mark.parametrize(
    "archive", ["archive_with_twins", "large_archive"], indirect=True
)
def test_approx_similar_stocks_has_exact_cosines_and_high_recall(spark, archive):
    cosines_sql = """
        WITH returns AS (
            SELECT stock, trade_date, r / sqrt(sum(r * r) OVER (PARTITION BY stock)) AS unit
            FROM (SELECT *, ln(adj_close / previous_close) AS r FROM closes WHERE previous_close IS NOT NULL)
            QUALIFY count(*) OVER (PARTITION BY stock) >= 60 AND sum(r * r) OVER (PARTITION BY stock) > 0
        )
        SELECT a.stock AS stock_a, b.stock AS stock_b, sum(a.unit * b.unit) AS cosine
        FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.stock < b.stock
        GROUP BY ALL HAVING cosine >= 0.9
    """
    exact = {(a, b): cosine for a, b, cosine in query_archive(archive, cosines_sql)}
    pairs = collect_sorted(jobs.approx_similar_stocks(spark, archive))
    assert all(
        similarity == pytest.approx(exact[a, b], rel=1e-9) for a, b, similarity in pairs
    )
    assert len(set(pairs)) == len(pairs) >= 0.95 * len(exact) > 0
