"""Batch backfills that rebuild stored results from the full tick archive. Reruns overwrite the target table.

Results are aggregated before stock names are joined. This keeps names out of the large shuffle and bounds the join's
rows per stock by the number of calendar periods.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.market import build_adjusted_history
from tapewatch.operators.monthly import monthly_summary, monthly_totals
from tapewatch.operators.quotes import NUMERIC_COLUMNS
from tapewatch.operators.records import (
    anomaly_records,
    format_anomalies,
    monthly_records,
)
from tapewatch.operators.symbols import with_names
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    AnomalyRule,
    detect_anomalous_windows,
)
from tapewatch.plans.inputs import read_names, read_raw_ticks, read_ticks
from tapewatch.sinks.scratch import materialize, create_scratch_folder
from tapewatch.sinks.tables import ReplacedTable
from tapewatch.sources.topics import ANOMALY_TOPIC, MONTHLY_TOPIC, open_topic


def _replace(df: DataFrame, destination: str | None) -> DataFrame:
    spark = df.sparkSession
    return ReplacedTable(spark, destination or create_scratch_folder(spark)).write(df)


def backfill_monthly_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write each listed stock's monthly average close, low, high and volume."""
    totals = monthly_totals(read_ticks(spark, data_dir))
    return _replace(
        monthly_summary(totals.join(read_names(spark, data_dir), "stock")), destination
    )


def backfill_price_anomalies(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Write each listed stock's anomalous windows. Unlike the streaming job, this includes late quotes."""
    anomalies = detect_anomalous_windows(read_ticks(spark, data_dir), rule)
    return _replace(
        format_anomalies(anomalies.join(read_names(spark, data_dir), "stock")),
        destination,
    )


def backfill_result_topics(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish each key's final record from the archive to both result topics, to seed or repair an index.

    ``destination`` is the address of the topics. Returns the published records.
    """
    address = destination or create_scratch_folder(spark)
    ticks = read_ticks(spark, data_dir)
    names = read_names(spark, data_dir)
    records_by_topic = {
        MONTHLY_TOPIC: monthly_records(monthly_totals(ticks).join(names, "stock")),
        ANOMALY_TOPIC: anomaly_records(
            detect_anomalous_windows(ticks, rule).join(names, "stock")
        ),
    }
    published = []
    for topic, records in records_by_topic.items():
        published.append(
            materialize(
                records.select(
                    F.lit(topic).alias("topic"), "record_key", "record_value"
                )
            )
        )
        open_topic(spark, address, topic).publish(published[-1])
    return reduce(DataFrame.unionByName, published)


def enriched_ticks(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the valid ticks of listed stocks with their current names, as a shared input for downstream jobs."""
    enriched = with_names(
        read_ticks(spark, data_dir),
        read_names(spark, data_dir),
        read_raw_ticks(spark, data_dir),
    )
    return _replace(
        enriched.select(
            "tick_id", "stock", "stock_name", "trade_date", *NUMERIC_COLUMNS
        ),
        destination,
    )


def adjusted_price_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write corrected, gap-filled daily prices per stock, adjusted for splits and dividends, for charts and models."""
    return _replace(build_adjusted_history(read_ticks(spark, data_dir)), destination)
