"""Base class and shared utilities for streaming jobs."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewatch.sinks import filesystem
from tapewatch.sinks.scratch import create_scratch_folder, scratch_scope

HEALTH_CHECK_SECONDS = 1
POLL_SECONDS = 0.05

# A query runs its first batch immediately. With this trigger interval, it effectively never runs a second.
INFINITE_INTERVAL = "36500 days"

# Grace period for a query to finish its batch on shutdown. A batch interrupted after that is replayed on restart.
SHUTDOWN_SECONDS = 30

# Returns the ``stock`` to ``stock_name`` lookup table for the next micro-batch.
NamesProvider = Callable[[], DataFrame]


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one ``folder`` (a scratch folder by default).

    A new job on the same folder resumes from the checkpoint. Spark replays interrupted batches, so ``process`` must be
    idempotent: it must read only state from before the batch and write only under that batch's ID.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream, then store and publish its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its latest batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with an ``availableNow`` trigger if none is given."""
        contents = [
            name
            for name in filesystem.list_folder(self.spark, self.folder)
            if not name.startswith("_")
        ]
        if contents and "checkpoint" not in contents:
            raise FileExistsError(
                f"{self.folder} is not empty, but holds no checkpoint to resume from"
            )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.prepare(*streams)
            .writeStream.queryName(f"{type(self).__name__} in {self.folder}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available input, then stop."""
        self.start(*streams).awaitTermination()
        return self

    def take_one_batch(self, *streams: DataFrame) -> Self:
        """Process a single micro-batch, then stop even if input remains."""
        query = self.start(*streams, interval=INFINITE_INTERVAL)
        try:
            while query.lastProgress is None and not query.awaitTermination(
                POLL_SECONDS
            ):
                pass
        finally:
            query.stop()
        return self

    def fix_setting(self, name: str, value: object) -> None:
        """Persist a setting the job's state depends on. Raise ``ValueError`` if it differs from the stored value."""
        for entry in filesystem.list_folder(self.spark, self.folder):
            if entry.startswith(f"_{name}=") and entry != f"_{name}={value}":
                raise ValueError(
                    f"{self.folder} was begun with {entry[1:]}; use a new folder for {name}={value}"
                )
        filesystem.make_folder(self.spark, f"{self.folder}/_{name}={value}")

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)


@contextmanager
def running(
    jobs: Sequence[tuple[StreamJob, DataFrame]], interval: str | None
) -> Iterator[list[StreamingQuery]]:
    """Start each job on its stream, yield the queries, and stop them gracefully on exit."""
    with ExitStack() as stack:
        queries = []
        for job, stream in jobs:
            queries.append(job.start(stream, interval=interval))
            stack.callback(_finish_batch_and_stop, queries[-1])
        yield queries


def _finish_batch_and_stop(query: StreamingQuery) -> None:
    def get_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_ts = get_progress_ts()
    deadline = time.monotonic() + SHUTDOWN_SECONDS
    while (
        query.status["isTriggerActive"]
        and get_progress_ts() == initial_ts
        and time.monotonic() < deadline
    ):
        time.sleep(POLL_SECONDS)
    query.stop()


def run_jobs(
    jobs: Sequence[tuple[StreamJob, DataFrame]],
    interval: str | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Process each job's backlog in order. If ``interval`` is given, then run them concurrently until ``stop`` is set.

    If a job fails, the others are stopped and its error is raised.
    """
    stop = stop or threading.Event()
    for job, stream in jobs:
        if not stop.is_set():
            with running([(job, stream)], None) as queries:
                _supervise_queries(queries, stop)
    if interval is not None and not stop.is_set():
        with running(jobs, interval) as queries:
            _supervise_queries(queries, stop)


def _supervise_queries(
    queries: Sequence[StreamingQuery], stop: threading.Event
) -> None:
    terminated = False
    while not (terminated or stop.is_set()):
        terminated = any(
            query.awaitTermination(HEALTH_CHECK_SECONDS) for query in queries
        )


def get_batch_token(spark: SparkSession, batch_id: int) -> str:
    """Return a batch token that is stable across replays and unique across checkpoints. Call only from ``process``."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch across several writes and unpersist on exit. Lost blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def together(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run a batch's independent writes concurrently, so none waits for another's straggler tasks and commit."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(writes)) as pool:
        for future in [
            pool.submit(copy_context().run, inherit_properties(write))
            for write in writes
        ]:
            future.result()
