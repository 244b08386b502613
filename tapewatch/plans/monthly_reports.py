"""Reports by calendar month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import (
    month_index,
    month_start,
    year_and_month,
    format_year_month,
    format_year,
)
from tapewatch.functions.folds import build_agg_exprs
from tapewatch.operators.monthly import (
    MONTHLY_AGGREGATORS,
    close_average,
    summary_measures,
    monthly_totals,
    running_totals,
)
from tapewatch.operators.quotes import get_latest_daily_quotes
from tapewatch.operators.records import monthly_key
from tapewatch.operators.symbols import parse_directory_entries, with_names
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    AnomalyRule,
    detect_anomalous_windows,
)
from tapewatch.plans.inputs import (
    read_names,
    read_raw_ticks,
    read_symbol_lines,
    read_ticks,
)


def monthly_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full monthly summary changelog: the month-to-date values after each quote of a listed stock."""
    raw_ticks = read_raw_ticks(spark, data_dir)
    totals = running_totals(read_ticks(spark, data_dir), keys_like=raw_ticks)
    updates = with_names(totals, read_names(spark, data_dir), keys_like=raw_ticks)
    return updates.select(
        "tick_id", monthly_key().alias("record_key"), "tick_count", *summary_measures()
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly measures to yearly and all-time levels, per stock and market-wide."""
    period_columns = {
        "year": format_year("month_start"),
        "year_month": format_year_month("month_start"),
    }
    monthly = monthly_totals(read_ticks(spark, data_dir)).withColumns(period_columns)
    grouping_sets = [
        [*scope, *period]
        for scope in (["stock"], [])
        for period in (["year_month"], ["year"], [])
    ]
    rollup = monthly.groupingSets(grouping_sets, "stock", "year", "year_month").agg(
        *build_agg_exprs(MONTHLY_AGGREGATORS)
    )
    return rollup.select(
        F.when(F.col("stock").isNull(), "market").otherwise("stock").alias("scope"),
        F.coalesce("stock", F.lit("")).alias("stock"),
        F.coalesce("year_month", "year", F.lit("all")).alias("period"),
        "tick_count",
        *summary_measures(),
    )


def monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly OHLC bars with a volume-weighted close from each day's latest quote."""
    candles = (
        get_latest_daily_quotes(read_ticks(spark, data_dir))
        .groupBy(month_start("trade_date").alias("month_start"), "stock")
        .agg(
            F.count("*").alias("trading_days"),
            F.min_by("open_price", "trade_date").alias("month_open"),
            F.max_by("close_price", "trade_date").alias("month_close"),
            F.min("low_price").alias("low"),
            F.max("high_price").alias("high"),
            F.sum("volume").alias("volume_sum"),
            F.try_divide(
                F.sum(F.col("close_price") * F.col("volume")), F.sum("volume")
            ).alias("weighted_close"),
        )
    )
    return candles.select(*year_and_month(), "*").drop("month_start")


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each stock's monthly average close and volume."""
    stock_window = Window.partitionBy("stock").orderBy("month_no")

    def ratio_to_prior(measure: str, lag_months: int) -> Column:
        return F.try_divide(
            measure,
            F.first(measure).over(stock_window.rangeBetween(-lag_months, -lag_months)),
        )

    monthly = monthly_totals(read_ticks(spark, data_dir))
    return monthly.select(
        "*", close_average(), month_index("month_start").alias("month_no")
    ).select(
        *year_and_month(),
        "stock",
        "close_avg",
        "volume_sum",
        ratio_to_prior("close_avg", 1).alias("close_ratio"),
        ratio_to_prior("volume_sum", 1).alias("volume_ratio"),
        ratio_to_prior("close_avg", 12).alias("close_year_ratio"),
        ratio_to_prior("volume_sum", 12).alias("volume_year_ratio"),
    )


def monthly_volume_leaders(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each month's top listed stocks by volume, with their share of the month's volume.

    Spark applies the limit on ``place`` in every task before the shuffle, so no task ranks a whole month.
    """
    monthly = monthly_totals(read_ticks(spark, data_dir)).join(
        read_names(spark, data_dir), "stock"
    )
    market_totals = monthly.groupBy("month_start").agg(
        F.sum("volume_sum").alias("market_volume")
    )
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("volume_sum"), "stock")
    )
    leaders = monthly.withColumn("place", rank).filter(F.col("place") <= top)
    volume_share = F.try_divide("volume_sum", "market_volume").alias("volume_share")
    return leaders.join(market_totals, "month_start").select(
        *year_and_month(), "place", "stock", "stock_name", "volume_sum", volume_share
    )


def exchange_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly active stocks, quotes, volume and turnover by each stock's current listing exchange."""
    monthly = (
        read_ticks(spark, data_dir)
        .groupBy("stock", month_start("trade_date").alias("month_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.sum("volume").alias("volume_sum"),
            F.sum(F.col("close_price") * F.col("volume")).alias("turnover"),
        )
    )
    exchanges = parse_directory_entries(read_symbol_lines(spark, data_dir)).select(
        "stock", "exchange"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tick_count", "volume_sum", "turnover")
    ]
    return (
        monthly.join(exchanges, "stock", "left")
        .fillna({"exchange": "unknown"})
        .groupBy(*year_and_month(), "exchange")
        .agg(F.count("*").alias("stock_count"), *sum_exprs)
    )


def monthly_anomaly_overview(
    spark: SparkSession, data_dir: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Summarize each stock and month with the count and maximum price range of overlapping anomalous windows."""
    ticks = read_ticks(spark, data_dir)
    overlap_months = F.array_distinct(
        F.transform(F.sequence("start_date", F.date_sub("end_date", 1)), month_start)
    )
    anomalies = (
        detect_anomalous_windows(ticks, rule)
        .withColumn("month_start", F.explode(overlap_months))
        .groupBy("stock", "month_start")
        .agg(
            F.count("*").alias("anomaly_count"),
            F.max("high_low_diff").alias("worst_diff"),
        )
    )
    monthly = (
        monthly_totals(ticks)
        .join(anomalies, ["stock", "month_start"], "left")
        .fillna({"anomaly_count": 0})
    )
    return monthly.select(
        *year_and_month(),
        "stock",
        close_average(),
        "volume_sum",
        "anomaly_count",
        "worst_diff",
    )
