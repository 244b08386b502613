"""Live per-stock views: latest quotes and alerts on new all-time highs and lows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.folds import build_agg_exprs
from tapewatch.functions.prices import RANGE_AGGREGATORS
from tapewatch.operators.quotes import NUMERIC_COLUMNS, valid_ticks
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import with_preceding_aggregates
from tapewatch.sinks.tables import BatchTable, KeyedTable
from tapewatch.sources.archive import stream_table
from tapewatch.streaming.inputs import load_names
from tapewatch.streaming.job import NamesProvider, StreamJob, cached
from tapewatch.streaming.replay import slice_by_quantiles, replay


class LatestQuoteJob(StreamJob):
    """Upserts each stock's quote for its latest trade date. Corrections overwrite it; quotes for earlier dates don't.

    Stock names are joined at read time rather than stored, so renames and new listings appear immediately.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        names_provider: NamesProvider,
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.names = names_provider
        self.board = KeyedTable(spark, f"{self.folder}/board", ["stock"], expiring=True)

    def prepare(self, ticks_df: DataFrame) -> DataFrame:
        quotes_df = valid_ticks(ticks_df).select(
            "stock", "tick_id", "trade_date", *NUMERIC_COLUMNS
        )
        return get_latest_by_key(quotes_df, ["stock"], ["trade_date", "tick_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        enriched_df = self.board.read().join(self.names(), "stock")
        return enriched_df.select(
            "stock", "stock_name", "tick_id", "trade_date", *NUMERIC_COLUMNS
        )


class PriceExtremeAlertJob(StreamJob):
    """Appends an alert when a tick sets its stock's all-time high or low. Ticks must arrive in ``tick_id`` order.

    Only ticks outside the stored price range can trigger an alert or update the state, so only those are sorted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.extremes = KeyedTable(
            spark, f"{self.folder}/extremes", ["stock"], expiring=True
        )
        self.alerts = BatchTable(spark, f"{self.folder}/alerts")

    def prepare(self, ticks_df: DataFrame) -> DataFrame:
        price_cols = [
            F.col("low_price").alias("low"),
            F.col("high_price").alias("high"),
        ]
        return valid_ticks(ticks_df).select(
            "tick_id", "stock", "trade_date", *price_cols
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = (
            self.extremes.read(before=batch_id) if batch_id else batch_df.limit(0)
        )
        ticks_df = join_lookup(
            batch_df,
            state_df.select("stock", F.struct(*RANGE_AGGREGATORS).alias("stored")),
            ["stock"],
            "left",
        )
        is_candidate = (
            F.col("stored").isNull()
            | _exceeds_extreme("low", F.col("stored.low"))
            | _exceeds_extreme("high", F.col("stored.high"))
        )

        with cached(ticks_df.filter(is_candidate)) as candidates_df:
            self.alerts.write(_build_alerts(candidates_df), batch_id)
            updated_extremes = {
                kind: agg.combine(F.col("stored")[kind], F.col(kind))
                for kind, agg in RANGE_AGGREGATORS.items()
            }
            self.extremes.write(
                candidates_df.withColumns(updated_extremes)
                .groupBy("stock")
                .agg(*build_agg_exprs(RANGE_AGGREGATORS)),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _exceeds_extreme(kind: str, extreme: Column) -> Column:
    return F.col(kind) > extreme if kind == "high" else F.col(kind) < extreme


def _build_alerts(ticks_df: DataFrame) -> DataFrame:
    """Return one row per new high or low, relative to the ``stored`` extremes and earlier ticks in the same batch."""

    def build_alert(kind: str) -> Column:
        previous_price = RANGE_AGGREGATORS[kind].combine(
            F.col("stored")[kind], F.col(f"earlier_{kind}")
        )
        details = F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("price"),
            previous_price.alias("previous_price"),
        )
        return F.when(_exceeds_extreme(kind, previous_price), details)

    running_extremes_df = with_preceding_aggregates(
        ticks_df, ["stock"], "tick_id", RANGE_AGGREGATORS
    )
    alerts_df = running_extremes_df.select(
        "*", F.inline(F.array(build_alert("high"), build_alert("low")))
    ).filter(F.col("kind").isNotNull())
    return alerts_df.select(
        "tick_id", "kind", "stock", "trade_date", "price", "previous_price"
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain the latest quote for each listed stock. Late quotes never overwrite newer ones."""
    job = LatestQuoteJob(spark, load_names(spark, data_dir), destination)
    return job.catch_up(stream_table(spark, data_dir, "ticks")).result()


def stream_new_extremes(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Emit an alert whenever a streamed quote sets a new all-time high or low for its stock."""
    return replay(
        PriceExtremeAlertJob(spark, destination),
        data_dir,
        ["ticks"],
        slice_by_quantiles("tick_id", num_slices),
    ).result()
