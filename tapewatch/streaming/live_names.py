"""Streaming jobs that enrich ticks with stock names from a changing symbol directory.

These jobs read two streams, ticks and symbol lines, that advance together in ``received_at``. Events within a
micro-batch are ordered by timestamp, so the results don't depend on batch boundaries.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.folds import MIN
from tapewatch.operators.monthly import (
    MONTHLY_AGGREGATORS,
    monthly_summary,
    monthly_totals,
)
from tapewatch.operators.quotes import valid_ticks
from tapewatch.operators.symbols import parse_name_lines, with_names_at_arrival
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.tables import BatchTable, KeyedTable
from tapewatch.streaming.job import StreamJob
from tapewatch.streaming.replay import slice_by_quantiles, replay

NAME_LINE_COLUMNS = ["stock", "received_at", "line_id", "stock_name"]
MAX_HOLD = datetime.timedelta(days=30)


class TickAndNameJob(StreamJob):
    """Base class for jobs that process a union of ticks (projected to ``tick_columns``) and name lines."""

    tick_columns: tuple[str, ...] = ("tick_id", "stock", "received_at", "trade_date")

    def prepare(self, ticks: DataFrame, symbol_lines: DataFrame) -> DataFrame:
        names = parse_name_lines(symbol_lines).select(*NAME_LINE_COLUMNS)
        return (
            valid_ticks(ticks)
            .select(*self.tick_columns)
            .unionByName(names, allowMissingColumns=True)
        )

    def split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a batch into ticks and name lines."""
        is_tick = F.col("tick_id").isNotNull()
        return batch_df.filter(is_tick).select(*self.tick_columns), batch_df.filter(
            ~is_tick
        ).select(*NAME_LINE_COLUMNS)


class NameAtArrivalJob(TickAndNameJob):
    """Joins each tick with its stock name as of arrival time. The name history is stored in ``versions``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        keys = ["stock", "received_at"]
        self.versions = KeyedTable(
            spark, f"{self.folder}/versions", keys, newest_by="line_id", expiring=True
        )

    def named_ticks(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the name history and as-of join the ticks to it, dropping any that precede a stock's first name."""
        ticks, names = self.split(batch_df)
        self.versions.write(
            get_latest_by_key(names, self.versions.keys, ["line_id"]), batch_id
        )
        return with_names_at_arrival(ticks, self.versions.read(before=batch_id + 1))


class TickEnrichmentJob(NameAtArrivalJob):
    """Appends each tick with its stock name as of arrival time. Later renames do not update existing rows."""

    tick_columns = (*TickAndNameJob.tick_columns, "close_price")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.ticks = BatchTable(spark, f"{self.folder}/ticks")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ticks.write(
            self.named_ticks(batch_df, batch_id).drop("received_at"), batch_id
        )

    def result(self) -> DataFrame:
        return self.ticks.read()


class MonthlyByLiveNameJob(NameAtArrivalJob):
    """Upserts the monthly summary by stock and name, so a rename splits the month into one row per name."""

    tick_columns = (
        *TickAndNameJob.tick_columns,
        "close_price",
        "low_price",
        "high_price",
        "volume",
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        keys = ["stock", "stock_name", "month_start"]
        self.months = KeyedTable(
            spark, f"{self.folder}/months", keys, period="month_start", expiring=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = monthly_totals(
            self.named_ticks(batch_df, batch_id), by=["stock", "stock_name"]
        )
        self.months.merge(totals, MONTHLY_AGGREGATORS, batch_id)

    def result(self) -> DataFrame:
        return monthly_summary(self.months.read())


class TickBufferJob(TickAndNameJob):
    """Buffers ticks that arrive before their stock is listed, and releases them if it is listed within ``max_hold``.

    Each batch of ``outcomes`` contains the ticks ``released`` or ``expired`` in that batch, plus those still ``held``,
    which carry over to the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        max_hold: datetime.timedelta = MAX_HOLD,
    ):
        super().__init__(spark, folder)
        self.max_hold = max_hold
        self.listings = KeyedTable(
            spark, f"{self.folder}/listings", ["stock"], expiring=True
        )
        self.outcomes = BatchTable(spark, f"{self.folder}/outcomes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ticks, names = self.split(batch_df)
        first_listing = F.min(F.struct("received_at", "line_id", "stock_name"))
        self.listings.merge(
            names.groupBy("stock").agg(first_listing.alias("listing")),
            {"listing": MIN},
            batch_id,
        )
        if batch_id:
            buffered_ticks = self.outcomes.batch(batch_id - 1).filter(
                F.col("status") == "held"
            )
            ticks = ticks.unionByName(buffered_ticks.select(*self.tick_columns))
        joined = join_lookup(
            ticks,
            self.listings.read(before=batch_id + 1).drop("batch_id"),
            ["stock"],
            "left",
        )
        self.outcomes.write(
            self._outcomes(joined, now=batch_df.agg(F.max("received_at")).scalar()),
            batch_id,
        )

    def _outcomes(self, ticks: DataFrame, now: Column) -> DataFrame:
        """Compute the status as of ``now`` for each tick that arrived before its stock was listed."""
        listed_at = F.col("listing.received_at")
        deadline = F.col("received_at") + F.lit(self.max_hold)
        early_ticks = ticks.filter(
            listed_at.isNull() | (listed_at > F.col("received_at"))
        )
        status = (
            F.when(listed_at <= deadline, "released")
            .when(now > deadline, "expired")
            .otherwise("held")
        )
        listing = F.when(listed_at <= deadline, F.col("listing"))
        outcome_columns = {
            "status": status,
            "stock_name": listing["stock_name"],
            "released_at": listing["received_at"],
        }
        return early_ticks.withColumns(outcome_columns).drop("listing")

    def result(self) -> DataFrame:
        """Return every tick that was buffered, with its current ``status``."""
        is_current = (F.col("status") != "held") | (
            F.col("batch") == self.outcomes.batch_count() - 1
        )
        outcomes = self.outcomes.log().filter(is_current)
        return outcomes.select(
            "tick_id", "stock", "trade_date", "status", "stock_name", "released_at"
        )


def _replay_ticks_and_symbols(
    job: TickAndNameJob, data_dir: str, slices: int | None
) -> DataFrame:
    return replay(
        job,
        data_dir,
        ["ticks", "symbol_lines"],
        slice_by_quantiles("received_at", slices),
    ).result()


def stream_name_at_arrival(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Enrich each streamed quote with its stock name as of arrival time."""
    return _replay_ticks_and_symbols(
        TickEnrichmentJob(spark, destination), data_dir, slices
    )


def stream_monthly_live_names(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Maintain the monthly summary as symbols change, grouping each stock's quotes by its name as of arrival time."""
    return _replay_ticks_and_symbols(
        MonthlyByLiveNameJob(spark, destination), data_dir, slices
    )


def stream_held_ticks(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Buffer quotes that arrive before their symbol for up to 30 days, expiring any left at the end of the archive."""
    return _replay_ticks_and_symbols(
        TickBufferJob(spark, destination), data_dir, slices
    ).replace("held", "expired", subset=["status"])
