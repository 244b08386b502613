"""Forecast each stock's trading volume for the next month."""

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import month_index, month_start, year_and_month
from tapewatch.models import TRAINING_END
from tapewatch.models.linear import fit_linear
from tapewatch.plans.inputs import read_ticks
from tapewatch.sinks.scratch import materialize

FEATURES = [
    "from_usual_level",  # how far the month's mean log tick volume is below its average over all months to date
    "from_recent_level",  # the same for the last three months
    "from_typical_tick",  # how much of the month's volume comes from a few large ticks
    "late_trend",  # whether volume was rising towards month end
    "days_missed",  # log ratio of the month's weekdays to its days with a quote
    "calendar_change",  # log ratio of next month's weekday count to this month's
]

# Cap on log volume, so that its exponential doesn't overflow a double.
MAX_LOG_VOLUME = 700.0


def _capped_log_volume(volume: Column) -> Column:
    return F.when(volume.isNotNull(), F.least(F.log1p(volume), F.lit(MAX_LOG_VOLUME)))


def _count_weekdays(month: Column) -> Column:
    """Count the weekdays in the month: 20 in the first four weeks, plus any among the remaining days."""
    last_days = [F.date_add(month, offset) for offset in (28, 29, 30)]
    return 20 + sum(
        ((day <= F.last_day(month)) & (F.weekday(day) < 5)).cast("int")
        for day in last_days
    )


def build_monthly_examples(ticks: DataFrame) -> DataFrame:
    """Return one row per stock and month with the month-end ``FEATURES``, ``next_volume`` and log ``growth``."""
    log_tick_volume = F.log1p("volume")
    day = F.dayofmonth("trade_date")
    months = ticks.groupBy("stock", month_start("trade_date").alias("month_start")).agg(
        F.sum("volume").alias("volume_sum"),
        F.count("*").alias("tick_count"),
        F.avg(log_tick_volume).alias("typical_tick"),
        (F.sum(log_tick_volume * day) / F.sum(day)).alias("late_tick"),
        F.bit_count(F.bit_or(F.pow(2, day).cast("long"))).alias("days"),
    )
    months = months.withColumn("month_no", month_index("month_start"))

    stock_window = Window.partitionBy("stock").orderBy("month_no")
    month = F.col("month_start")
    tick_mean = F.col("typical_tick")
    log_volume = _capped_log_volume(F.col("volume_sum"))
    examples = months.withColumns(
        {
            "from_usual_level": F.avg(tick_mean).over(stock_window) - tick_mean,
            "from_recent_level": F.avg(tick_mean).over(
                stock_window.rangeBetween(-2, Window.currentRow)
            )
            - tick_mean,
            "from_typical_tick": tick_mean + F.ln("tick_count") - log_volume,
            "late_trend": F.col("late_tick") - tick_mean,
            "days_missed": F.ln(_count_weekdays(month) / F.col("days")),
            "calendar_change": F.ln(
                _count_weekdays(F.add_months(month, 1)) / _count_weekdays(month)
            ),
            "next_volume": F.first("volume_sum").over(stock_window.rangeBetween(1, 1)),
        }
    )
    growth = (_capped_log_volume(F.col("next_volume")) - log_volume).alias("growth")
    return examples.select(
        "stock", "month_start", "volume_sum", "next_volume", growth, *FEATURES
    )


def next_month_volume_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime.date = TRAINING_END
) -> DataFrame:
    """Fit a linear regression to month-over-month changes in log volume, and ``forecast`` each stock's next month.

    Training uses only months whose following month ends before ``training_end``. Months from that date onwards get a
    forecast. With insufficient training data, the forecast falls back to the current month's volume.
    """
    months = materialize(build_monthly_examples(read_ticks(spark, data_dir)))
    training = months.filter(
        (F.add_months("month_start", 2) <= training_end) & F.col("growth").isNotNull()
    )
    row_count, stddev = training.agg(F.count("*"), F.stddev("growth")).first()
    if row_count > len(FEATURES) + 1 and stddev > 0:
        growth = fit_linear(
            LinearRegression(regParam=1 / row_count, solver="normal"),
            training,
            FEATURES,
            "growth",
        )
    else:
        growth = F.lit(0.0)
    log_forecast = F.least(
        _capped_log_volume(F.col("volume_sum")) + growth, F.lit(MAX_LOG_VOLUME)
    )
    forecast = F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast")
    holdout = months.filter(F.col("month_start") >= training_end)
    return holdout.select(
        *year_and_month(), "stock", "volume_sum", "next_volume", forecast
    )
