"""Predict the probability that a stock is anomalous in the days after a quote."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.prices import relative_range
from tapewatch.models import TRAINING_END
from tapewatch.models.linear import fit_linear
from tapewatch.operators.series import stock_date_window, daily_ranges
from tapewatch.operators.windows import DEFAULT_RULE, AnomalyRule
from tapewatch.plans.inputs import read_ticks
from tapewatch.sinks.scratch import materialize

RECENT_DAYS = 5
MIN_RANGE = 1e-3


def _build_features(rule: AnomalyRule) -> dict[str, Column]:
    """Build a stock's end-of-day features. To avoid leakage, no window frame extends past the current row."""
    history_window = stock_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    recent_window = history_window.rowsBetween(1 - RECENT_DAYS, Window.currentRow)
    log_range = F.ln(F.greatest(relative_range(), F.lit(MIN_RANGE)))
    anomalous_days = F.count_if(rule.exceeded_by(relative_range())).over(history_window)
    weekday_flags = [
        (F.weekday(F.date_add("trade_date", offset + 1)) < 5).cast("int")
        for offset in range(rule.window_days)
    ]
    return {
        "range_today": log_range,
        "range_recently": F.avg(log_range).over(recent_window),
        "range_usually": F.avg(log_range).over(history_window),
        "wild_day_rate": F.ln(
            (anomalous_days + 0.25) / (F.count("*").over(history_window) + 50)
        ),
        "price_level": F.log1p("low"),
        "weekdays_ahead": sum(weekday_flags),
    }


def build_labelled_days(ticks: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Return features per stock and day, with an ``outcome`` label for whether the following window is anomalous."""
    days = daily_ranges(ticks)
    outcome_window = stock_date_window().rangeBetween(1, rule.window_days)
    features = _build_features(rule)
    days = days.withColumns(
        {
            **features,
            "next_low": F.min("low").over(outcome_window),
            "next_high": F.max("high").over(outcome_window),
        }
    )
    outcome = rule.exceeded_by(relative_range("next_low", "next_high")).eqNullSafe(True)
    return days.select("stock", "trade_date", outcome.alias("outcome"), *features)


def anomaly_risk_model(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    training_end: datetime.date = TRAINING_END,
) -> DataFrame:
    """Predict each stock's ``risk`` of an upcoming anomaly by logistic regression, alongside the actual ``outcome``.

    Training uses only days whose outcome window ends before ``training_end``. Days from that date onwards are scored.
    If the training set doesn't contain both classes, the risk falls back to the smoothed base rate.
    """
    days = materialize(build_labelled_days(read_ticks(spark, data_dir), rule))
    training = days.filter(
        F.col("trade_date") < training_end - datetime.timedelta(days=rule.window_days)
    )
    row_count, anomaly_count = training.agg(F.count("*"), F.count_if("outcome")).first()
    if 0 < anomaly_count < row_count:
        estimator = LogisticRegression(regParam=1 / row_count, maxIter=25, tol=1e-4)
        risk = 1 / (
            1
            + F.exp(
                -fit_linear(estimator, training, list(_build_features(rule)), "outcome")
            )
        )
    else:
        risk = F.lit((anomaly_count + 1) / (row_count + 2))
    return days.filter(F.col("trade_date") >= training_end).select(
        "stock", "trade_date", "outcome", risk.alias("risk")
    )
