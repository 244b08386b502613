"""Streaming jobs for the monthly summary.

Monthly totals are independent of quote order and never finalized, so they use a streaming aggregation without a
watermark, backed by Spark's state store. Map-side partial aggregation reduces a hot stock key to one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.dates import year_and_month
from tapewatch.operators.monthly import (
    MONTHLY_AGGREGATORS,
    summary_measures,
    monthly_totals,
)
from tapewatch.operators.quotes import NUMERIC_COLUMNS, parse_quotes, valid_ticks
from tapewatch.operators.records import monthly_key, monthly_records
from tapewatch.plans.inputs import read_ticks
from tapewatch.sinks.tables import KeyedTable
from tapewatch.sources.archive import stream_table
from tapewatch.sources.topics import MONTHLY_TOPIC, open_topic
from tapewatch.streaming.inputs import load_names, stream_in_batches, stream_lines
from tapewatch.streaming.job import NamesProvider, StreamJob
from tapewatch.streaming.results import BatchNames, NameLog, ResultSink

MONTHLY_INPUT_COLUMNS = (
    "stock",
    "trade_date",
    "close_price",
    "low_price",
    "high_price",
    "volume",
)
TOTALS_STATE_SCHEMA = "struct<close_count: bigint, close_sum: double, low: double, high: double, volume_sum: double>"


def create_monthly_sink(
    spark: SparkSession, folder: str, address: str | None = None
) -> ResultSink:
    """Create a sink for the ``months`` table in ``folder`` and the monthly topic at ``address`` (or ``folder``)."""
    topic = open_topic(spark, address or folder, MONTHLY_TOPIC)
    table = KeyedTable(
        spark,
        f"{folder}/months",
        ["stock", "month_start"],
        period="month_start",
        expiring=True,
    )
    return ResultSink(table, topic, monthly_records)


class MonthlyTotalsStore:
    """Stores a job's monthly totals in its ``months`` table, optionally seeded from the valid ticks in ``history``.

    The history is merged in the first batch, so it is counted exactly once. Late quotes add to the seeded totals.
    """

    def __init__(
        self,
        job: StreamJob,
        address: str | None = None,
        history: DataFrame | None = None,
    ):
        self.sink = create_monthly_sink(job.spark, job.folder, address)
        self.history = history
        if history is not None or self.sink.table.batch_count() == 0:
            job.fix_setting("seeded", history is not None)

    def add(self, quotes: DataFrame, names: BatchNames, batch_id: int) -> None:
        """Merge a batch of quotes into the totals of all stocks, and publish updated months for listed stocks only."""
        quotes = quotes.select(*MONTHLY_INPUT_COLUMNS)
        if batch_id == 0 and self.history is not None:
            quotes = quotes.union(self.history.select(*MONTHLY_INPUT_COLUMNS))
        self.sink.publish(
            self.sink.table.merge(
                monthly_totals(quotes), MONTHLY_AGGREGATORS, batch_id
            ),
            names,
            batch_id,
        )


class MonthlySummaryJob(StreamJob):
    """Upserts the monthly totals changed by each batch of quote lines, and publishes those of listed stocks.

    Unlisted stocks are aggregated too, so a stock's totals include quotes received before it was listed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        names_provider: NamesProvider,
        folder: str | None = None,
        address: str | None = None,
    ):
        super().__init__(spark, folder)
        self.names = names_provider
        self.name_log = NameLog(spark, self.folder, names_provider)
        self.sink = create_monthly_sink(spark, self.folder, address)

    def prepare(self, quote_lines: DataFrame) -> DataFrame:
        return monthly_totals(parse_quotes(quote_lines))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sink.write(batch_df, self.name_log.advance(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.sink.read(self.names())


class SeededMonthlyJob(StreamJob):
    """Runs only the monitor's monthly aggregation: totals per stock and month over ``history`` and new quotes."""

    def __init__(
        self,
        spark: SparkSession,
        names_provider: NamesProvider,
        history: DataFrame,
        folder: str | None = None,
        address: str | None = None,
    ):
        super().__init__(spark, folder)
        self.names = names_provider
        self.name_log = NameLog(spark, self.folder, names_provider)
        self.ledger = MonthlyTotalsStore(self, address, history)

    def prepare(self, quote_lines: DataFrame) -> DataFrame:
        return parse_quotes(quote_lines).select(*MONTHLY_INPUT_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.add(batch_df, self.name_log.advance(batch_id), batch_id)

    def result(self) -> DataFrame:
        totals_with_names = self.ledger.sink.table.read().join(self.names(), "stock")
        return totals_with_names.select(
            monthly_key().alias("record_key"), "tick_count", *summary_measures()
        )


class MonthlyTotalsJob(StreamJob):
    """Aggregates all valid ticks into monthly totals that are stored only in the checkpoint's state store."""

    output_mode = "update"

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return monthly_totals(valid_ticks(ticks))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return read_checkpoint_totals(self.spark, f"{self.folder}/checkpoint")


def read_checkpoint_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the running totals from the checkpoint of a ``MonthlyTotalsJob`` or ``MonthlySummaryJob``."""
    # The state store names its fields after the aggregate functions; a cast renames them by position.
    totals = F.col("value").cast(TOTALS_STATE_SCHEMA)
    state = (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.*", totals.alias("totals"))
    )
    return state.select(*year_and_month(), "stock", "totals.*")


class DeduplicatedMonthlyJob(StreamJob):
    """Computes monthly totals over deduplicated quotes, no matter how often or how late a quote is redelivered.

    ``dropDuplicates`` would shuffle every copy of a quote to one task and keep unbounded state on the executors.
    Instead, each batch is deduplicated first, then checked against a table of seen quotes that is pruned by date.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        quote_keys = ["stock", "trade_date", *NUMERIC_COLUMNS]
        monthly_keys = ["stock", "month_start"]
        self.seen = KeyedTable(
            spark, f"{self.folder}/seen", quote_keys, period="trade_date", expiring=True
        )
        self.months = KeyedTable(
            spark,
            f"{self.folder}/months",
            monthly_keys,
            period="month_start",
            expiring=True,
        )

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return valid_ticks(ticks).select(*self.seen.keys)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = self.seen.insert(batch_df.distinct(), batch_id)
        self.months.merge(monthly_totals(new_quotes), MONTHLY_AGGREGATORS, batch_id)

    def result(self) -> DataFrame:
        return self.months.read().select(
            *year_and_month(),
            "stock",
            F.col("tick_count").alias("quote_count"),
            *summary_measures(),
        )


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Aggregate raw lines into monthly average close, low, high and volume per stock, as JSON records and a table."""
    job = MonthlySummaryJob(spark, load_names(spark, data_dir), destination)
    return job.catch_up(stream_lines(spark, data_dir, "quote_lines")).result()


def stream_seeded_monthly(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Seed the monthly totals from the tick archive, then update them from the stream of quote lines."""
    job = SeededMonthlyJob(
        spark,
        load_names(spark, data_dir),
        read_ticks(spark, data_dir),
        destination,
        address,
    )
    return job.catch_up(stream_lines(spark, data_dir, "quote_lines")).result()


def stream_monthly_resume(
    spark: SparkSession, data_dir: str, slices: int = 2
) -> DataFrame:
    """Stop the monthly stream after its first batch of ticks, resume it, and return the checkpointed totals.

    The second job recovers the list of processed files and their totals solely from the checkpoint.
    """
    ticks = stream_in_batches(spark, data_dir, "ticks", slices)
    stopped_job = MonthlyTotalsJob(spark).take_one_batch(ticks)
    return MonthlyTotalsJob(spark, stopped_job.folder).catch_up(ticks).result()


def stream_deduplicated_monthly(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain the monthly summary over an at-least-once source, counting each distinct quote once."""
    return (
        DeduplicatedMonthlyJob(spark, destination)
        .catch_up(stream_table(spark, data_dir, "ticks"))
        .result()
    )
