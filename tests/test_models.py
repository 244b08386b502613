"""Evaluate the models on held-out data and check for look-ahead leakage."""

from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapewatch import jobs
from tapewatch.models import profile_clusters, unusual_ticks
from tests.archives import assign_arrival_ids, make_tick, write_archive
from tests.compare import assert_same_rows, query_archive, collect_sorted


@pytest.fixture(params=["sample_archive", "large_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_risk_model_meets_min_auc_on_holdout(spark, archive):
    outcomes_sql = """
        SELECT d.stock, d.trade_date, a.stock IS NOT NULL AS outcome
        FROM stock_days d LEFT JOIN anomalies a ON a.stock = d.stock AND a.start_date = d.trade_date + 1
        WHERE d.trade_date >= DATE '2022-07-01'
    """
    result_df = jobs.anomaly_risk_model(spark, archive)
    assert_same_rows(
        collect_sorted(result_df, "stock", "trade_date", "outcome"),
        query_archive(archive, outcomes_sql),
    )
    scored = result_df.toArrow().to_pandas()
    positives = scored.outcome.sum()
    negatives = (~scored.outcome).sum()
    roc_auc = (
        scored.risk.rank()[scored.outcome].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert scored.risk.between(0, 1).all()
    assert roc_auc >= 0.65


def test_volume_forecast_beats_naive_baseline(spark, archive):
    volumes_sql = """
        SELECT m.year, m.month, m.stock, m.volume_sum, n.volume_sum AS next_volume
        FROM stock_months m LEFT JOIN stock_months n
          ON n.stock = m.stock AND n.year::INT * 12 + n.month::INT = m.year::INT * 12 + m.month::INT + 1
        WHERE m.year || m.month >= '202207'
    """
    result_df = jobs.next_month_volume_forecast(spark, archive)
    assert_same_rows(
        collect_sorted(result_df.drop("forecast")), query_archive(archive, volumes_sql)
    )
    months = result_df.toArrow().to_pandas()
    assert np.isfinite(months.forecast).all() and (months.forecast >= 0).all()
    log_volumes = np.log1p(months[["volume_sum", "next_volume", "forecast"]].dropna())
    assert (log_volumes.forecast - log_volumes.next_volume).abs().mean() <= 0.95 * (
        log_volumes.volume_sum - log_volumes.next_volume
    ).abs().mean()


@pytest.mark.parametrize(
    ("name", "columns", "before_october"),
    [
        (
            "anomaly_risk_model",
            ("stock", "trade_date", "risk"),
            "trade_date < '2022-10-01'",
        ),
        ("next_month_volume_forecast", ("stock", "month", "forecast"), "month < '10'"),
    ],
)
def test_future_ticks_do_not_affect_predictions(
    spark, sample_archive, tmp_path, name, columns, before_october
):
    ticks = pq.read_table(
        f"{sample_archive}/ticks.parquet",
        filters=[("trade_date", "<", date(2022, 10, 1))],
    )
    truncated_rows = collect_sorted(
        getattr(jobs, name)(spark, write_archive(tmp_path, ticks=ticks.to_pylist())),
        *columns,
    )
    full_rows = collect_sorted(
        getattr(jobs, name)(spark, sample_archive).where(before_october), *columns
    )
    assert [row[:2] for row in truncated_rows] == [row[:2] for row in full_rows]
    assert [row[2] for row in truncated_rows] == pytest.approx(
        [row[2] for row in full_rows], rel=1e-6
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("anomaly_risk_model", ("stock", "trade_date", "risk")),
        ("next_month_volume_forecast", ("stock", "month", "forecast")),
    ],
)
def test_training_excludes_holdout_period(
    spark, sample_archive, tmp_path, name, columns
):
    ticks = pq.read_table(
        f"{sample_archive}/ticks.parquet",
        filters=[[("trade_date", "<", date(2022, 7, 1))], [("stock", "<", "F")]],
    )
    subset_rows = collect_sorted(
        getattr(jobs, name)(spark, write_archive(tmp_path, ticks=ticks.to_pylist())),
        *columns,
    )
    full_rows = collect_sorted(
        getattr(jobs, name)(spark, sample_archive).where("stock < 'F'"), *columns
    )
    assert subset_rows and [row[:2] for row in subset_rows] == [
        row[:2] for row in full_rows
    ]
    assert [row[2] for row in subset_rows] == pytest.approx(
        [row[2] for row in full_rows], rel=1e-6
    )


def test_edge_cases_have_correct_outcomes_and_valid_risk_scores(spark, odd_archive):
    outcomes_sql = """
        SELECT d.stock, d.trade_date, a.stock IS NOT NULL AS outcome
        FROM stock_days d LEFT JOIN anomalies a ON a.stock = d.stock AND a.start_date = d.trade_date + 1
        WHERE d.trade_date >= DATE '2021-03-01'
    """
    result_df = jobs.anomaly_risk_model(
        spark, odd_archive, training_end=date(2021, 3, 1)
    )
    assert_same_rows(
        collect_sorted(result_df.drop("risk")), query_archive(odd_archive, outcomes_sql)
    )
    scored = result_df.toArrow().to_pandas()
    assert (
        scored.risk.between(0, 1).all()
        and scored.risk[scored.outcome].mean() > scored.risk[~scored.outcome].mean()
    )


def test_edge_cases_have_correct_volumes_and_valid_forecasts(spark, odd_archive):
    volumes_sql = "SELECT year, month, stock, volume_sum FROM stock_months WHERE year || month >= '202103'"
    result_df = jobs.next_month_volume_forecast(
        spark, odd_archive, training_end=date(2021, 3, 1)
    )
    assert_same_rows(
        collect_sorted(result_df.drop("next_volume", "forecast")),
        query_archive(odd_archive, volumes_sql),
    )
    months = result_df.toArrow().to_pandas()
    assert np.isfinite(months.forecast).all() and (months.forecast >= 0).all()
    assert not np.allclose(months.forecast, months.volume_sum)


@pytest.mark.parametrize(
    "archive", ["odd_archive", "sample_archive", "large_archive"], indirect=True
)
def test_clusters_are_compact_and_converged(spark, archive):
    profiles_sql = """
        SELECT stock, ln(1 + avg(close_price)), ln(1 + avg(volume)), avg((high_price - low_price) / high_price)
        FROM valid_ticks WHERE high_price > 0 AND high_price >= low_price GROUP BY stock
    """
    result_df = jobs.stock_profile_clusters(spark, archive)
    assert_same_rows(
        collect_sorted(result_df.drop("cluster")), query_archive(archive, profiles_sql)
    )
    stocks = result_df.toArrow().to_pandas()
    points = stocks[profile_clusters.FEATURES]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(stocks.cluster).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(stocks)), centroids.index.get_indexer(stocks.cluster)
    ]
    assert set(stocks.cluster) <= set(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (points.to_numpy() ** 2).sum()


def mahalanobis(
    features: dict[str, np.ndarray], baseline: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    covariances = {
        stock: np.cov(values.T, ddof=0) for stock, values in baseline.items()
    }
    market_cov = np.mean(list(covariances.values()), axis=0)
    distances = {}
    for stock, values in baseline.items():
        weight = len(values) / (len(values) + unusual_ticks.PRIOR_TICKS)
        shrunk_cov = (
            weight * covariances[stock]
            + (1 - weight) * market_cov
            + unusual_ticks.VARIANCE_FLOOR * np.eye(3)
        )
        centred = features[stock] - values.mean(axis=0)
        distances[stock] = np.sqrt(
            (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        )
    return distances


def test_scores_match_mahalanobis_distance_from_inliers(spark, odd_archive):
    scores = jobs.unusual_tick_scores(spark, odd_archive).toArrow().to_pandas()
    assert_same_rows(
        [(tick_id,) for tick_id in scores.tick_id],
        query_archive(odd_archive, "SELECT tick_id FROM valid_ticks"),
    )
    features = {
        stock: group[unusual_ticks.FEATURES].to_numpy()
        for stock, group in scores.groupby("stock")
    }
    initial_distances = mahalanobis(features, features)
    inliers = {
        stock: values[initial_distances[stock] <= unusual_ticks.OUTLIER_THRESHOLD]
        for stock, values in features.items()
    }
    for stock, expected in mahalanobis(features, inliers).items():
        assert scores.score[scores.stock == stock].to_numpy() == pytest.approx(expected)


def test_erroneous_high_prices_score_in_top_percentiles(spark, sample_archive):
    bad_ticks_sql = "SELECT tick_id FROM valid_ticks WHERE low_price > 0 AND high_price > 50 * low_price"
    scores = jobs.unusual_tick_scores(spark, sample_archive).toArrow().to_pandas()
    ranks = scores.set_index("tick_id").score.rank(pct=True)
    assert (
        ranks[
            [tick_id for (tick_id,) in query_archive(sample_archive, bad_ticks_sql)]
        ].min()
        > 0.98
    )


def test_same_swing_is_outlier_only_for_low_volatility_stock(spark, tmp_path):
    rng = np.random.default_rng(6)
    days = [date(2021, 1, 1) + timedelta(days=day) for day in range(301)]
    typical_ranges = {"CALM": 1.0, "WILD": 20.0}
    ticks = [
        make_tick(
            stock,
            day,
            100 - spread * rng.lognormal(0, 0.3),
            100.0,
            volume=rng.lognormal(8, 1),
        )
        for day in days[:-1]
        for stock, spread in typical_ranges.items()
    ]
    ticks += [
        make_tick(stock, days[-1], 80.0, 100.0, volume=3000.0)
        for stock in typical_ranges
    ]
    scores_df = jobs.unusual_tick_scores(
        spark, write_archive(tmp_path, ticks=assign_arrival_ids(ticks))
    )
    assert collect_sorted(
        scores_df.where("score > 5"), "stock", "trade_date", "main_cause"
    ) == [("CALM", days[-1], "swing")]


def test_models_return_defaults_with_insufficient_training_data(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        ticks=assign_arrival_ids([make_tick(stock, "2022-08-01") for stock in "AB"]),
    )
    assert (
        collect_sorted(jobs.anomaly_risk_model(spark, archive), "outcome", "risk")
        == [(False, 0.5)] * 2
    )
    assert_same_rows(
        collect_sorted(jobs.next_month_volume_forecast(spark, archive), "forecast"),
        [(100.0,)] * 2,
    )
    assert (
        collect_sorted(jobs.stock_profile_clusters(spark, archive), "cluster")
        == [(0,)] * 2
    )
    assert (
        collect_sorted(jobs.unusual_tick_scores(spark, archive), "score")
        == [(0.0,)] * 2
    )
