"""Streaming price anomaly detection.

Spark's watermark is global across feeds and advances only between micro-batches, so the rows it drops depend on batch
boundaries. Here, lateness is checked against each feed's own stream date instead (see ``operators.lateness``), which
makes the result independent of batching. Stream dates and window state are stored in tables next to the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.dates import FIRST_DATE
from tapewatch.functions.folds import MAX, elementwise_aggregator
from tapewatch.functions.prices import RANGE_AGGREGATORS, relative_range
from tapewatch.operators.lateness import get_first_arrivals, on_time_entries
from tapewatch.operators.quotes import parse_quotes, valid_ticks
from tapewatch.operators.records import anomaly_records
from tapewatch.operators.symbols import filter_listed_stocks
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    DAYS_PER_WEEK,
    AnomalyRule,
    aggregate_by_week,
    aggregate_by_window,
    filter_anomalous_windows,
    explode_weeks,
)
from tapewatch.sinks.tables import BatchTable, KeyedTable, SnapshotTable
from tapewatch.sources.topics import ANOMALY_TOPIC, open_topic
from tapewatch.streaming.inputs import load_names
from tapewatch.streaming.job import NamesProvider, StreamJob, cached
from tapewatch.streaming.replay import (
    slice_by_arrival_period,
    slice_by_quantiles,
    replay,
)
from tapewatch.streaming.results import BatchNames, NameLog, ResultSink

WEEK_GRACE_RULE = AnomalyRule(grace_days=7)

SECONDS_PER_DAY = 86_400

# Per-window state: the price range and the ID of the last batch that contributed a quote.
WEEK_STATE_AGGREGATES = {
    name: elementwise_aggregator(agg, DAYS_PER_WEEK)
    for name, agg in {**RANGE_AGGREGATORS, "entered_in": MAX}.items()
}


def create_anomaly_sink(
    spark: SparkSession, folder: str, address: str | None = None
) -> ResultSink:
    """Create a sink for the ``anomalies`` table in ``folder`` and the topic at ``address`` (default: ``folder``)."""
    topic = open_topic(spark, address or folder, ANOMALY_TOPIC)
    return ResultSink(
        KeyedTable(
            spark, f"{folder}/anomalies", ["stock", "start_date"], expiring=True
        ),
        topic,
        anomaly_records,
    )


def _record_arrivals(
    table: SnapshotTable, quotes_df: DataFrame, arrival_col: str, batch_id: int
) -> DataFrame:
    previous_df = table.batch(batch_id - 1) if batch_id else None
    return table.write(
        get_first_arrivals(quotes_df, arrival_col, previous_df), batch_id
    )


class PriceAnomalyJob(StreamJob):
    """Publishes and upserts the anomalous windows updated by each batch of quote lines, for listed stocks only.

    Window state is never evicted, since a window may still be open for a lagging feed. State is stored in a table,
    and each batch reads only the affected weeks. Each feed's lines must arrive in ``line_id`` order.

    Quotes for stocks not yet listed when their batch runs are dropped permanently and don't advance the stream date.
    """

    quote_columns: tuple[str, ...] = (
        "line_id",
        "feed_id",
        "stock",
        "trade_date",
        "low_price",
        "high_price",
    )

    def __init__(
        self,
        spark: SparkSession,
        names_provider: NamesProvider,
        folder: str | None = None,
        address: str | None = None,
        rule: AnomalyRule = DEFAULT_RULE,
    ):
        super().__init__(spark, folder)
        self.names = names_provider
        self.name_log = NameLog(spark, self.folder, names_provider)
        self.rule = rule
        self.fix_setting("window_days", rule.window_days)
        self.arrivals = SnapshotTable(spark, f"{self.folder}/arrivals", expiring=True)
        self.windows = KeyedTable(
            spark,
            f"{self.folder}/windows",
            ["stock", "week"],
            period="week",
            expiring=True,
        )
        self.anomalies = create_anomaly_sink(spark, self.folder, address)

    def prepare(self, quote_lines_df: DataFrame) -> DataFrame:
        return parse_quotes(quote_lines_df).select(*self.quote_columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stock_names = self.name_log.advance(batch_id)
        with cached(filter_listed_stocks(batch_df, stock_names.current)) as quotes_df:
            self.update_windows(
                quotes_df,
                self.record_arrivals(quotes_df, batch_id),
                stock_names,
                batch_id,
            )

    def record_arrivals(self, quotes_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the result of ``get_first_arrivals`` for a batch of quotes for listed stocks."""
        return _record_arrivals(self.arrivals, quotes_df, "line_id", batch_id)

    def update_windows(
        self,
        quotes_df: DataFrame,
        arrivals_df: DataFrame,
        stock_names: BatchNames,
        batch_id: int,
    ) -> None:
        """Merge quotes for listed stocks into the window state and emit anomalies. Arrivals must be recorded first."""
        weekly_df = aggregate_by_week(
            on_time_entries(quotes_df, arrivals_df, "line_id", self.rule)
        )
        weekly_df = weekly_df.withColumn(
            "entered_in",
            F.transform("high", lambda high: F.when(high.isNotNull(), batch_id)),
        )
        merged_df = self.windows.merge(weekly_df, WEEK_STATE_AGGREGATES, batch_id)
        windows_df = explode_weeks(merged_df, WEEK_STATE_AGGREGATES).filter(
            F.col("entered_in") == batch_id
        )
        self.anomalies.write(
            filter_anomalous_windows(windows_df.drop("entered_in"), self.rule),
            stock_names,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.anomalies.read(self.names())


class ClosedWindowAnomalyJob(StreamJob):
    """Appends each anomaly once, when the global stream date across all feeds closes its window.

    Only open windows are carried over between batches. Ticks must arrive in ``tick_id`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rule: AnomalyRule = WEEK_GRACE_RULE,
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.fix_setting("window_days", rule.window_days)
        self.arrivals = SnapshotTable(spark, f"{self.folder}/arrivals", expiring=True)
        self.windows = SnapshotTable(spark, f"{self.folder}/windows", expiring=True)
        self.anomalies = BatchTable(spark, f"{self.folder}/anomalies")

    def prepare(self, ticks_df: DataFrame) -> DataFrame:
        global_feed_id = F.lit(0).alias("feed_id")
        return valid_ticks(ticks_df).select(
            "tick_id", global_feed_id, "stock", "trade_date", "low_price", "high_price"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = _record_arrivals(self.arrivals, batch_df, "tick_id", batch_id)
        entries_df = on_time_entries(batch_df, arrivals_df, "tick_id", self.rule)
        entries_df = entries_df.select(
            "stock", *RANGE_AGGREGATORS, "first_start", "last_start"
        )
        if batch_id:
            open_windows_df = self.windows.batch(batch_id - 1).filter("is_open")
            entries_df = entries_df.union(
                open_windows_df.select(
                    "stock", *RANGE_AGGREGATORS, "start_date", "start_date"
                )
            )
        windows_df = aggregate_by_window(entries_df)

        stream_date = arrivals_df.agg(F.max("trade_date")).scalar()
        flagged_df = windows_df.withColumn(
            "is_open",
            F.date_add(self.rule.end_date(), self.rule.grace_days) > stream_date,
        )
        state_df = self.windows.write(
            flagged_df.filter(
                F.col("is_open") | self.rule.exceeded_by(relative_range())
            ),
            batch_id,
        )
        anomalies_df = filter_anomalous_windows(
            state_df.filter(~F.col("is_open")), self.rule
        )
        self.anomalies.write(
            anomalies_df.select(
                "stock", "start_date", "end_date", "low", "high", "high_low_diff"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.anomalies.read()


class WatermarkedAnomalyJob(StreamJob):
    """Publishes and upserts anomalies using Spark's sliding windows, with the grace period as the watermark delay.

    This job is cheaper for feeds that stay in sync: closed windows are evicted from state and each batch is one pass.
    The trade-off is that lateness is evaluated per micro-batch and across all feeds. For quotes in date order, the
    result matches ``PriceAnomalyJob``. Only stocks listed at query start are processed and advance the watermark.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        names_provider: NamesProvider,
        folder: str | None = None,
        address: str | None = None,
        rule: AnomalyRule = DEFAULT_RULE,
    ):
        super().__init__(spark, folder)
        self.names = names_provider
        self.name_log = NameLog(spark, self.folder, names_provider)
        self.rule = rule
        self.fix_setting("window_days", rule.window_days)
        self.anomalies = create_anomaly_sink(spark, self.folder, address)

    def prepare(self, quote_lines_df: DataFrame) -> DataFrame:
        # The watermark starts at the Unix epoch and would drop older quotes, so measure event time from FIRST_DATE.
        event_time = F.timestamp_seconds(
            F.datediff("trade_date", F.lit(FIRST_DATE)).cast("long") * SECONDS_PER_DAY
        )
        start_day = (F.unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")
        return (
            filter_listed_stocks(parse_quotes(quote_lines_df), self.names())
            .withColumn("event_time", event_time)
            .withWatermark("event_time", f"{self.rule.grace_days} days")
            .groupBy(
                "stock",
                F.window("event_time", f"{self.rule.window_days} days", "1 day"),
            )
            .agg(F.min("low_price").alias("low"), F.max("high_price").alias("high"))
            .select(
                "stock",
                F.date_add(F.lit(FIRST_DATE), start_day).alias("start_date"),
                "low",
                "high",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        anomalies_df = filter_anomalous_windows(
            batch_df.filter(F.col("start_date") >= FIRST_DATE), self.rule
        )
        self.anomalies.write(anomalies_df, self.name_log.advance(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.anomalies.read(self.names())


def stream_price_anomalies(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rule: AnomalyRule = DEFAULT_RULE,
    num_slices: int | None = None,
) -> DataFrame:
    """Detect windows with an excessive price range in raw quote lines. Late quotes are excluded from closed windows."""
    job = PriceAnomalyJob(spark, load_names(spark, data_dir), destination, rule=rule)
    return replay(
        job, data_dir, ["quote_lines"], slice_by_quantiles("line_id", num_slices)
    ).result()


def stream_closed_anomalies(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rule: AnomalyRule = WEEK_GRACE_RULE,
    num_slices: int | None = None,
) -> DataFrame:
    """Emit one final result per anomaly when its window closes, after a grace period for late quotes."""
    job = ClosedWindowAnomalyJob(spark, destination, rule)
    return replay(
        job, data_dir, ["ticks"], slice_by_quantiles("tick_id", num_slices)
    ).result()


def stream_watermarked_anomalies(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rule: AnomalyRule = DEFAULT_RULE,
    period: str = "month",
) -> DataFrame:
    """Detect anomalies in raw quote lines with bounded state, using a watermark to close windows after each period.

    Each batch holds the lines received in one ``period``: an hour, day, week or month. A quote is excluded from windows
    that end on or before the watermark: the latest date of any listed stock in earlier periods, minus the grace period.
    """
    job = WatermarkedAnomalyJob(
        spark, load_names(spark, data_dir), destination, rule=rule
    )
    return replay(
        job, data_dir, ["quote_lines"], slice_by_arrival_period(period)
    ).result()
