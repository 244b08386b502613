"""Reports on input data quality issues and their impact on the results."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.operators.gaps import find_quote_gaps
from tapewatch.operators.quotes import (
    is_quote_line,
    is_valid_tick,
    parse_quotes,
    parse_quote_fields,
    tick_error_reason,
)
from tapewatch.plans.inputs import (
    read_names,
    read_quote_lines,
    read_raw_ticks,
    read_ticks,
)
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import materialize
from tapewatch.sources.archive import read_table


def file_delivery_report(
    spark: SparkSession, data_dir: str, header_lines: int = 1
) -> DataFrame:
    """Count the accepted, unlisted and rejected lines per delivered file, with the date range of the accepted lines."""
    line = F.col("line")
    is_data_line = F.col("line_no") > header_lines
    fields = parse_quote_fields(line)
    lines = read_table(spark, data_dir, "quote_lines").select(
        "file_name",
        is_data_line.alias("counted"),
        F.when(is_data_line & is_quote_line(line), fields["stock"]).alias("stock"),
        fields["trade_date"].alias("trade_date"),
    )
    listed = read_names(spark, data_dir).select("stock", F.lit(True).alias("kept"))
    accepted_trade_date = F.when(F.col("kept"), F.col("trade_date"))
    return (
        join_lookup(lines, listed, ["stock"], "left")
        .groupBy("file_name")
        .agg(
            F.count_if("counted").alias("line_count"),
            F.count("kept").alias("kept"),
            (F.count("stock") - F.count("kept")).alias("unlisted"),
            (F.count_if("counted") - F.count("stock")).alias("rejected"),
            F.min(accepted_trade_date).alias("first_date"),
            F.max(accepted_trade_date).alias("last_date"),
        )
    )


def replayed_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate quote lines and the excess volume they add to the totals.

    Only lines whose hash occurs more than once are shuffled and compared as text.
    """
    lines = read_quote_lines(spark, data_dir).withColumn("digest", F.xxhash64("line"))
    duplicate_hashes = materialize(
        lines.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    line_counts = (
        join_lookup(lines, duplicate_hashes, ["digest"], "left_semi")
        .groupBy("line")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
    extra_volume = (F.col("volume") * (F.col("copies") - 1)).alias("extra_volume")
    return parse_quotes(line_counts.filter(F.col("copies") > 1)).select(
        "first_line_id",
        "last_line_id",
        "stock",
        "trade_date",
        "copies",
        "file_count",
        extra_volume,
    )


def unlisted_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stocks whose quotes are dropped because they have no symbol entry, with any likely listed match."""
    listed = read_names(spark, data_dir).select("stock")
    stock_totals = (
        read_ticks(spark, data_dir)
        .groupBy("stock")
        .agg(
            F.count("*").alias("tick_count"),
            F.sum("volume").alias("volume_sum"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    normalized_symbol = F.translate(
        F.trim("stock"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("tidied")
    symbol_lookup = listed.groupBy(normalized_symbol).agg(
        F.min("stock").alias("likely_stock")
    )
    unlisted = stock_totals.join(listed, "stock", "left_anti").select(
        "*", normalized_symbol
    )
    return unlisted.join(symbol_lookup, "tidied", "left").drop("tidied")


def suspect_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived ticks that are invalid or have inconsistent prices that would distort ranges."""
    classified = read_raw_ticks(spark, data_dir).select(
        "tick_id", "stock", "trade_date", tick_error_reason().alias("problem")
    )
    return classified.filter(F.col("problem").isNotNull())


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's gaps: consecutive trading days with no quote, which leave its windows and months incomplete."""
    return find_quote_gaps(read_ticks(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tick count, invalid tick count and stream time progress per feed and arrival date.

    Stream time is the latest valid trade date seen so far for any listed stock. It closes the anomaly windows, so a
    large ``days_advanced`` causes in-flight quotes to be dropped as late. ``silent_days`` and ``days_behind`` indicate
    a stalled or lagging feed. A feed that is still idle on the archive's last arrival date gets a row for that date,
    with zero ticks and the number of idle days so far.
    """
    ticks = read_raw_ticks(spark, data_dir)
    is_valid = is_valid_tick()
    listed = read_names(spark, data_dir).select("stock", F.lit(True).alias("is_listed"))
    daily_stats = materialize(
        join_lookup(ticks, listed, ["stock"], "left")
        .groupBy("feed_id", F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(~is_valid).alias("invalid_count"),
            F.max(F.when(is_valid & F.col("is_listed"), F.col("trade_date"))).alias(
                "newest_date"
            ),
        )
    )
    max_received_date = daily_stats.agg(F.max("received_date")).scalar()
    idle_feeds = (
        daily_stats.groupBy("feed_id")
        .agg(F.max("received_date").alias("last_heard"))
        .filter(F.col("last_heard") < max_received_date)
    )
    daily_stats = daily_stats.union(
        idle_feeds.select("feed_id", max_received_date, F.lit(0), F.lit(0), F.lit(None))
    )
    feed_window = Window.partitionBy("feed_id").orderBy("received_date")

    def days_since_previous(date_column: str) -> Column:
        return F.datediff(date_column, F.lag(date_column).over(feed_window))

    return daily_stats.withColumn(
        "newest_date", F.max("newest_date").over(feed_window)
    ).withColumns(
        {
            "silent_days": days_since_previous("received_date")
            - (F.col("tick_count") > 0).cast("int"),
            "days_advanced": days_since_previous("newest_date"),
            "days_behind": F.datediff("received_date", "newest_date"),
        }
    )
