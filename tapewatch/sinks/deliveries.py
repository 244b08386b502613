"""Applying delivered files to a stored table exactly once."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from tapewatch.scaling.lookup import join_lookup


class IdempotentSink(Protocol):
    """A table or topic that commits each batch with a receipt listing its source files."""

    def batch_count(self) -> int: ...

    def has_receipts(self) -> bool: ...

    def receipts(self) -> DataFrame: ...


def process_new_files(
    sink: IdempotentSink,
    lines: DataFrame,
    write_batch: Callable[[DataFrame, int, DataFrame], object],
) -> None:
    """Call ``write_batch(new_lines, batch_id, receipt)`` with the lines from files that ``sink`` hasn't ingested yet.

    Files are identified by ``file_name``. ``write_batch`` must commit the batch atomically with the receipt listing
    these files, so a crash can't leave a file ingested but unrecorded. It is skipped if all files are already ingested.
    """
    batch_id = sink.batch_count()
    if sink.has_receipts():
        lines = join_lookup(lines, sink.receipts(), ["file_name"], "left_anti")
        if lines.isEmpty():
            return
    write_batch(lines, batch_id, lines.select("file_name").distinct())
