"""Jobs that query and audit the two result topics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.folds import MAX, MIN
from tapewatch.operators.records import (
    ANOMALY_DOCUMENT,
    MONTHLY_DOCUMENT,
    anomaly_key,
    monthly_key,
    split_anomaly_key,
    split_monthly_key,
    extract_anomaly_key_stock,
)
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import with_preceding_aggregates
from tapewatch.sinks.scratch import materialize
from tapewatch.sources.archive import read_table
from tapewatch.sources.topics import ANOMALY_TOPIC, MONTHLY_TOPIC


def _top_n(documents: DataFrame, order_by: list[Column], count: int) -> DataFrame:
    """Return the top ``count`` documents with their rank in ``place``. Ranking is applied after the limit."""
    return (
        documents.orderBy(*order_by)
        .limit(count)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_months(documents: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest monthly documents by year and month."""
    latest = _top_n(
        documents, [F.desc("year"), F.desc("month"), F.asc("record_key")], count
    )
    return latest.select(
        "place",
        "record_key",
        "year",
        "month",
        "stock",
        "stock_name",
        "close_avg",
        "low",
        "high",
        "volume_sum",
    )


def top_anomalies(documents: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest anomaly documents by window end date."""
    latest = _top_n(documents, [F.desc("end_date"), F.asc("record_key")], count)
    return latest.select(
        "place",
        "record_key",
        "stock_name",
        "start_date",
        "end_date",
        "low",
        "high",
        "high_low_diff",
    )


def newest_months(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Read the latest published monthly documents by year and month."""
    return top_months(
        MONTHLY_DOCUMENT.newest(read_table(spark, data_dir, "monthly_records")), count
    )


def newest_anomalies(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Read the latest published anomaly documents by window end date."""
    return top_anomalies(
        ANOMALY_DOCUMENT.newest(read_table(spark, data_dir, "anomaly_records")), count
    )


def published_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the keys of both result topics into stock, name and period, and count the updates per key."""

    def build_catalog(table: str, topic: str, key_parts: Column) -> DataFrame:
        records = read_table(spark, data_dir, table).filter(
            F.col("record_key").isNotNull()
        )
        keys = records.groupBy("record_key").agg(
            F.count_distinct("record_id").alias("updates")
        )
        return keys.withColumn("parts", key_parts).select(
            F.lit(topic).alias("topic"), "record_key", "parts.*", "updates"
        )

    key = F.col("record_key")
    monthly_catalog = build_catalog(
        "monthly_records", MONTHLY_TOPIC, split_monthly_key(key)
    )
    return monthly_catalog.unionByName(
        build_catalog("anomaly_records", ANOMALY_TOPIC, split_anomaly_key(key))
    )


def record_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published records that an index rejects, and those it accepts despite a key/value mismatch."""

    def find_defects(topic: str, parsed: DataFrame, expected_key: Column) -> DataFrame:
        key = F.col("record_key")
        defect = (
            F.when(key.isNull(), "no_key")
            .when(~F.col("usable"), "bad_value")
            .when(key != expected_key, "key_mismatch")
        )
        classified = parsed.select(
            F.lit(topic).alias("topic"), "record_id", key, defect.alias("defect")
        )
        return classified.filter(F.col("defect").isNotNull()).distinct()

    monthly = MONTHLY_DOCUMENT.parse(read_table(spark, data_dir, "monthly_records"))
    anomalies = ANOMALY_DOCUMENT.parse(read_table(spark, data_dir, "anomaly_records"))
    return find_defects(
        MONTHLY_TOPIC, monthly, monthly_key(F.concat_ws("-", "year", "month"))
    ).unionByName(
        find_defects(
            ANOMALY_TOPIC,
            anomalies.select("*", extract_anomaly_key_stock()),
            anomaly_key(),
        )
    )


def record_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly records that revert to an older state, such as those replayed after a crash.

    In a consistent topic, a key's low never increases and its high and volume never decrease. ``is_current`` flags
    regressions that are the latest record for their key and are therefore still visible in the index.
    """
    aggregators = {"low": MIN, "high": MAX, "volume_sum": MAX}
    valid_records = MONTHLY_DOCUMENT.only(*aggregators).usable(
        read_table(spark, data_dir, "monthly_records")
    )
    records = materialize(valid_records.distinct())
    regressions = with_preceding_aggregates(
        records, ["record_key"], "record_id", aggregators
    ).filter(
        (F.col("low") > F.col("earlier_low"))
        | (F.col("high") < F.col("earlier_high"))
        | (F.col("volume_sum") < F.col("earlier_volume_sum"))
    )
    last_ids = records.groupBy("record_key").agg(F.max("record_id").alias("last_id"))
    return join_lookup(regressions, last_ids, ["record_key"], keys_like=records).select(
        "record_id",
        "record_key",
        *aggregators,
        F.col("earlier_low").alias("best_low"),
        F.col("earlier_high").alias("best_high"),
        F.col("earlier_volume_sum").alias("best_volume"),
        (F.col("record_id") == F.col("last_id")).alias("is_current"),
    )
