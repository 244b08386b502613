"""Parquet tables written in numbered batches, with one ``batch=<n>`` folder per batch.

Each batch is written to a hidden staging folder and then renamed, so commits are atomic and replaying a batch after a
crash is idempotent. Committed folders are immutable. A table supports one writer at a time.

Streaming state tables are opened with ``expiring`` set. Such a table deletes the folders it wrote once they have been
superseded and are no longer needed for a replay. Folders written by earlier runs are never deleted.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.folds import Aggregators
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.sizes import fits_broadcast
from tapewatch.sinks import filesystem
from tapewatch.sinks.scratch import materialize

BATCH_PREFIX = "batch="
RECEIPT = "_input/receipt"

# A keyed table compacts every 16 batches into one folder, every 16 of those into one, and so on.
COMPACTION_FAN_IN = 16

# Maximum number of date range predicates pushed down to the Parquet reader for a batch.
MAX_PUSHDOWN_RANGES = 32


def commit(
    df: DataFrame, folder: str, receipt: DataFrame | None = None
) -> filesystem.StagedFolder | None:
    """Atomically write ``df`` to ``folder``. Return the committed folder, or ``None`` if it already exists."""
    spark = df.sparkSession
    if filesystem.exists(spark, folder):
        # A stateful stream saves its state only as its rows are computed, so a replayed batch still has to run.
        df.write.format("noop").mode("append").save()
        return None
    staged_folder = filesystem.StagedFolder(spark, folder)
    df.write.parquet(staged_folder.staging)
    if receipt is not None:
        receipt.write.parquet(f"{staged_folder.staging}/{RECEIPT}")
    staged_folder.commit()
    return staged_folder


class BatchTable:
    """An append-only table containing the rows of all its batches."""

    def __init__(self, spark: SparkSession, path: str, expiring: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.expiring = expiring
        self._schema: StructType | None = None
        self._written: list[filesystem.StagedFolder] = []

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        names = filesystem.list_folder(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix(BATCH_PREFIX))
            for name in names
            if name.startswith(BATCH_PREFIX)
        ]
        return max(batch_ids, default=-1) + 1

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        receipt: DataFrame | None = None,
    ) -> DataFrame:
        """Write ``df`` as a batch (by default the next one) unless it already exists, and return the stored batch.

        ``receipt`` holds metadata about the batch's input and is committed atomically with the rows.
        """
        batch_id = self.batch_count() if batch_id is None else batch_id
        self._schema = df.schema
        self._commit(df, self._folder(batch_id), receipt)
        if len(self._written) > 2:
            self._expire({self._folder(batch_id), *self._folders(batch_id)})
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self.log().drop("batch")

    def log(self) -> DataFrame:
        """Read the full write history, including the ``batch`` partition column."""
        return self._scan(self.path)

    def has_receipts(self) -> bool:
        """Return whether any batch has an input receipt."""
        batch_ids_desc = reversed(range(self.batch_count()))
        return any(
            filesystem.exists(self.spark, f"{self._folder(batch_id)}/{RECEIPT}")
            for batch_id in batch_ids_desc
        )

    def receipts(self) -> DataFrame:
        """Read the input receipts of all batches."""
        return self.spark.read.parquet(f"{self.path}/{BATCH_PREFIX}*/{RECEIPT}")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch_id}"

    def _folders(self, end: int) -> list[str]:
        """Return the folders that make up the table's state before batch ``end``."""
        return [self._folder(batch_id) for batch_id in range(end)]

    def _commit(
        self, df: DataFrame, folder: str, receipt: DataFrame | None = None
    ) -> None:
        committed_folder = commit(df, folder, receipt)
        if committed_folder and self.expiring and receipt is None:
            self._written.append(committed_folder)

    def _expire(self, retained_paths: set[str]) -> None:
        for folder in self._written:
            if folder.path not in retained_paths:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.path in retained_paths
        ]

    def _scan(self, *folders: str) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*folders)


class SnapshotTable(BatchTable):
    """A table where each batch is a full snapshot. Readers see the previous snapshot until a rerun succeeds."""

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.batch(self.batch_count() - 1)

    def _folders(self, end: int) -> list[str]:
        return [self._folder(end - 1)]


class ReplacedTable(SnapshotTable):
    """A snapshot table compatible with any Parquet reader. After a commit, older batches are moved to ``_replaced``."""

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        receipt: DataFrame | None = None,
    ) -> DataFrame:
        stored_df = super().write(df, batch_id, receipt)
        latest_folder = f"{BATCH_PREFIX}{self.batch_count() - 1}"
        for name in filesystem.list_folder(self.spark, self.path):
            if name.startswith(BATCH_PREFIX) and name != latest_folder:
                filesystem.make_folder(self.spark, f"{self.path}/_replaced")
                filesystem.rename(
                    self.spark, f"{self.path}/{name}", f"{self.path}/_replaced/{name}"
                )
        return stored_df


class KeyedTable(BatchTable):
    """A merge-on-read table. Each batch stores only its upserts, and reads return the latest row per key.

    Rows are versioned by the ``batch_id`` that wrote them. For out-of-order input, set ``newest_by`` to another
    ordering column. If ``period`` names a date key column, updates scan only the affected dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: str = "batch_id",
        period: str | None = None,
        expiring: bool = False,
    ):
        super().__init__(spark, path, expiring)
        self.keys = list(keys)
        self.newest_by = newest_by
        self.period = period

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        receipt: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the stored batch."""
        batch_id = self.batch_count() if batch_id is None else batch_id
        df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        stored_df = super().write(self._clustered(df), batch_id, receipt)
        self._compact(batch_id + 1)
        return stored_df

    def merge(
        self,
        updates_df: DataFrame,
        aggregators: Aggregators,
        batch_id: int,
        receipt: DataFrame | None = None,
    ) -> DataFrame:
        """Merge partial aggregates (at most one row per key) into the table and return the upserted rows."""
        if batch_id == 0:
            return self.write(
                updates_df.select(*self.keys, *aggregators), batch_id, receipt
            )
        updates_df, history = self._meet(updates_df, batch_id)
        stored_df = self._newest(history, batch_id).select(
            *self.keys, F.struct(*aggregators).alias("stored")
        )
        merged_cols = [
            agg.combine(F.col("stored")[name], F.col(name)).alias(name)
            for name, agg in aggregators.items()
        ]
        return self.write(
            updates_df.join(stored_df, self.keys, "left").select(
                *self.keys, *merged_cols
            ),
            batch_id,
            receipt,
        )

    def insert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the rows whose keys are not yet in the table. ``df`` must have unique keys."""
        if batch_id > 0:
            df, history = self._meet(df, batch_id)
            df = df.join(history, self.keys, "left_anti")
        return self.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally using only the batches earlier than ``before``."""
        end = self.batch_count() if before is None else before
        if end == 0:
            raise FileNotFoundError(f"{self.path} holds no batch yet")
        *change_folders, base_folder = self._folders(end)
        if not change_folders or self.newest_by != "batch_id":
            return self._newest(
                self._scan(*change_folders, base_folder), len(change_folders) + 1
            )
        changes_df = self._scan(*change_folders)
        return self._newest(changes_df, len(change_folders)).unionByName(
            self._without(self._scan(base_folder), changes_df)
        )

    def read_near(self, df: DataFrame, before: int) -> DataFrame:
        """Like ``read``, but pruned for a join with ``df`` on their shared key columns.

        Non-matching rows are filtered out where that needs no shuffle, which keeps small batches cheap.
        """
        return self._newest(self._near(self._scan(*self._folders(before)), df), before)

    def _without(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Anti-join ``base_df`` against the keys of ``changes_df``, shuffling as few rows as possible."""
        keys_df = changes_df.select(*self.keys)
        if fits_broadcast(keys_df):
            return base_df.join(F.broadcast(keys_df), self.keys, "left_anti")
        if self.period is None:
            return base_df.join(keys_df, self.keys, "left_anti")
        # Safe to broadcast: there are at most 366 distinct dates per year.
        dates_df = F.broadcast(keys_df.select(self.period).distinct())
        unmatched_df = base_df.join(dates_df, self.period, "left_semi").join(
            keys_df, self.keys, "left_anti"
        )
        return base_df.join(dates_df, self.period, "left_anti").unionByName(
            unmatched_df
        )

    def _meet(self, df: DataFrame, before: int) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` and the stored rows it may match. Pruning a large table requires materializing ``df``."""
        history = self._scan(*self._folders(before))
        if fits_broadcast(history):
            return df, history
        df = materialize(df)
        return df, self._near(history, df)

    def _near(self, history: DataFrame, df: DataFrame) -> DataFrame:
        keys_df = df.select(*[key for key in self.keys if key in df.columns])
        if self.period in keys_df.columns:
            history = history.filter(_build_date_filter(keys_df, self.period))
        return (
            history.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
            if fits_broadcast(keys_df)
            else history
        )

    def _newest(self, history: DataFrame, num_writes: int) -> DataFrame:
        if num_writes == 1:
            return history
        return get_latest_by_key(history, self.keys, [self.newest_by]).select(
            *history.columns
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Sort each partition by date so that Parquet statistics enable data skipping."""
        return df if self.period is None else df.sortWithinPartitions(self.period)

    def _compacted(self, start: int, end: int) -> str:
        return f"{self.path}/_compacted/{start}-{end - 1}"

    def _folders(self, end: int, start: int = 0) -> list[str]:
        """Return the fewest folders that cover the batches in ``[start, end)``."""
        folders = []
        while end > start:
            compacted_spans = (
                span
                for span in _compacted_run_lengths(end)
                if filesystem.exists(self.spark, self._compacted(end - span, end))
            )
            span = next(compacted_spans, 1)
            folders.append(
                self._folder(end - 1) if span == 1 else self._compacted(end - span, end)
            )
            end -= span
        return folders

    def _compact(self, end: int) -> None:
        spans = _compacted_run_lengths(end)
        if not spans:
            return
        start = end - spans[0]
        latest_df = self._newest(self._scan(*self._folders(end, start)), end - start)
        self._commit(self._clustered(latest_df), self._compacted(start, end))


def _compacted_run_lengths(end: int) -> list[int]:
    """Return the possible lengths of compacted batch ranges ending at ``end``, longest first."""
    spans = []
    span = COMPACTION_FAN_IN
    while end % span == 0:
        spans.insert(0, span)
        span *= COMPACTION_FAN_IN
    return spans


def _build_date_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching exactly the dates in ``df``, of which there are at most 366 per year.

    Parquet statistics only support skipping by range, so the dates are also given as ranges, split at the widest gaps.
    """
    days = sorted(df.agg(F.collect_set(F.unix_date(column))).first()[0])
    if not days:
        return F.lit(False)
    gaps = sorted(
        sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
            : MAX_PUSHDOWN_RANGES - 1
        ]
    )
    starts = [days[0], *(after for _, after in gaps)]
    ends = [*(before for before, _ in gaps), days[-1]]
    range_filters = [
        F.col(column).between(*(F.date_from_unix_date(F.lit(day)) for day in bounds))
        for bounds in zip(starts, ends)
    ]
    return reduce(or_, range_filters) & F.unix_date(column).isin(days)
