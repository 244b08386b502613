"""Replay archived tables as streams, in their original arrival order.

The archive's files may be in any order, so they are read once and partitioned into an arbitrary number of slices. The
slices are then moved one at a time into the stream's source directory. Rows within a slice are unordered: the jobs
sort each micro-batch by its ids and timestamps.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.scaling.quantiles import sample_for_boundaries
from tapewatch.scaling.running import with_offsets
from tapewatch.scaling.sizes import estimate_size_bytes
from tapewatch.sinks import filesystem
from tapewatch.sinks.tables import BATCH_PREFIX, RECEIPT, BatchTable
from tapewatch.sources import archive
from tapewatch.sources.text_files import drop_headers
from tapewatch.streaming.job import StreamJob

MIN_SLICES = 2
SLICE_PREFIX = "slice="

# Tables above this size are range-partitioned before their slices are written. Otherwise every task could write one
# file per slice.
SHUFFLE_BYTES = 2**30

# Takes a table and returns a column expression for each row's slice id.
Slicer = Callable[[DataFrame], Column]


def slice_by_quantiles(
    order_col: Column | str, num_slices: int | None = None
) -> Slicer:
    """Return a slicer that splits a table at approximate quantiles of ``order_col``, which must not be null.

    ``num_slices`` defaults to enough slices for about ``BATCH_BYTES`` each. Use this for jobs whose result doesn't
    depend on batch boundaries.
    """
    order_col = F.col(order_col) if isinstance(order_col, str) else order_col

    def build_slice_expr(df: DataFrame) -> Column:
        count = num_slices or _estimate_slice_count(df)
        order_df = df.select(order_col.alias("place"))
        quantiles = F.percentile_approx(
            "place", [i / count for i in range(1, count + 1)], max(10_000, 20 * count)
        )
        # Collect the boundaries as strings, which represent both ids and timestamps losslessly.
        bounds = (
            sample_for_boundaries(order_df, count)
            .agg(quantiles.cast("array<string>"))
            .first()[0]
            or []
        )
        return _bisect_right(
            order_col,
            [F.lit(bound).cast(order_df.schema[0].dataType) for bound in bounds[:-1]],
        )

    return build_slice_expr


def slice_by_file_name(num_slices: int | None = None) -> Slicer:
    """Like ``slice_by_quantiles``, but for tables of text lines: each slice holds whole files, in file name order."""

    def build_slice_expr(lines_df: DataFrame) -> Column:
        lines_per_slice = max(
            1,
            math.ceil(
                lines_df.count() / (num_slices or _estimate_slice_count(lines_df))
            ),
        )
        files_df = with_offsets(
            lines_df.groupBy("file_name").count(), [], ["file_name"], "count"
        )
        first_files = (
            files_df.groupBy(F.floor(F.col("offset") / lines_per_slice))
            .agg(F.min("file_name"))
            .collect()
        )
        return _bisect_right(
            F.col("file_name"), [F.lit(name) for _, name in sorted(first_files)[1:]]
        )

    return build_slice_expr


def slice_by_arrival_period(unit: str) -> Slicer:
    """Slice by the ``hour``, ``day``, ``week`` or ``month`` of ``received_at``, regardless of table size."""

    def build_slice_expr(_: DataFrame) -> Column:
        day = F.to_date("received_at")
        first_day = day if unit in ("hour", "day") else F.trunc(day, unit)
        return 24 * F.unix_date(first_day) + (
            F.hour("received_at") if unit == "hour" else 0
        )

    if unit not in ("hour", "day", "week", "month"):
        raise ValueError(f"a period is an hour, a day, a week or a month, not {unit!r}")
    return build_slice_expr


def iter_replay_steps(
    job: StreamJob,
    data_dir: str,
    tables: Sequence[str],
    slicer: Slicer,
    header_lines: int = 1,
) -> Iterator[list[DataFrame]]:
    """Yield the streams of ``tables`` for successive runs of a job, making one more slice available at each step.

    All tables use the slice boundaries of the first. The slices and their source file names are stored in the job's
    folder, so a replay can be resumed and a later replay ingests only new files. The job must finish a step before the
    next one is requested, because advancing deletes the previous slice if this replay wrote it.
    """
    spark, root = job.spark, f"{job.folder}/_replay"
    ingest_table = BatchTable(spark, f"{root}/waiting")
    initial_batch_count = ingest_table.batch_count()
    _slice_new_files(
        ingest_table,
        {table: archive.read_table(spark, data_dir, table) for table in tables},
        slicer,
    )

    def read_stream(table: str) -> DataFrame:
        filesystem.make_folder(spark, f"{root}/{table}")
        reader = spark.readStream.schema(archive.SCHEMAS[table]).options(
            **archive.UNLIMITED_FILE_AGE
        )
        df = reader.option("recursiveFileLookup", True).parquet(f"{root}/{table}")
        return drop_headers(df, header_lines) if "line_no" in df.columns else df

    streams = [read_stream(table) for table in tables]
    step_count = 0
    for batch_id in range(ingest_table.batch_count()):
        folder = f"{ingest_table.path}/{BATCH_PREFIX}{batch_id}"
        pending_slices = {
            table: _list_slices(spark, f"{folder}/{table}") for table in tables
        }
        for slice_id in sorted(set().union(*pending_slices.values())):
            staged_slices = [
                filesystem.StagedFolder(
                    spark,
                    f"{root}/{table}/{batch_id}.{slice_id}",
                    f"{folder}/{table}/slice={slice_id}",
                )
                for table in tables
                if slice_id in pending_slices[table]
            ]
            for staged_slice in staged_slices:
                staged_slice.commit()
            step_count += 1
            yield streams
            if batch_id >= initial_batch_count:
                for staged_slice in staged_slices:
                    staged_slice.remove()
    if not step_count:
        # An earlier run may have committed the last slice without fully processing it.
        yield streams


def replay(
    job: StreamJob,
    data_dir: str,
    tables: Sequence[str],
    slicer: Slicer,
    header_lines: int = 1,
) -> StreamJob:
    """Stream archived ``tables`` through a job, which stops after each slice and resumes from its checkpoint."""
    for streams in iter_replay_steps(job, data_dir, tables, slicer, header_lines):
        job.catch_up(*streams)
    return job


def _estimate_slice_count(df: DataFrame) -> int:
    return max(math.ceil(estimate_size_bytes(df) / archive.BATCH_BYTES), MIN_SLICES)


def _bisect_right(value: Column, bounds: Sequence[Column], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``bounds`` less than or equal to ``value``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    left = _bisect_right(value, bounds[:mid], offset)
    right = _bisect_right(value, bounds[mid + 1 :], offset + mid + 1)
    return F.when(value < bounds[mid], left).otherwise(right)


def _list_slices(spark: SparkSession, folder: str) -> set[int]:
    names = filesystem.list_folder(spark, folder)
    return {
        int(name.removeprefix(SLICE_PREFIX))
        for name in names
        if name.startswith(SLICE_PREFIX)
    }


def _slice_new_files(
    ingest_table: BatchTable, tables: Mapping[str, DataFrame], slicer: Slicer
) -> None:
    """Write the rows of files not yet ingested as a new batch of slices, with a receipt that lists those files."""
    spark = ingest_table.spark
    batch_id = ingest_table.batch_count()
    ingested_files = (
        set(ingest_table.receipts().toArrow()["file"].to_pylist())
        if batch_id
        else set()
    )
    # Normalize URIs to match _metadata.file_path, which omits an empty authority.
    new_files = sorted(
        {
            file.replace(":///", ":/", 1)
            for df in tables.values()
            for file in df.inputFiles()
        }
        - ingested_files
    )
    if batch_id:
        if not new_files:
            return
        tables = {
            name: df.filter(F.col("_metadata.file_path").isin(new_files))
            for name, df in tables.items()
        }

    staged_batch = filesystem.StagedFolder(
        spark, f"{ingest_table.path}/{BATCH_PREFIX}{batch_id}"
    )
    slice_expr = slicer(next(iter(tables.values())))
    for name, df in tables.items():
        folder = f"{staged_batch.staging}/{name}"
        sliced_df = df.withColumn("slice", slice_expr)
        if estimate_size_bytes(df) > SHUFFLE_BYTES:
            sliced_df = sliced_df.repartitionByRange("slice", df.columns[0])
        sliced_df.write.partitionBy("slice").parquet(folder)
        if not batch_id and not _list_slices(spark, folder):
            # A job's tables exist only after its first micro-batch, so write a slice even if there are no rows.
            first_slice_id = min(
                _list_slices(spark, f"{staged_batch.staging}/{next(iter(tables))}"),
                default=0,
            )
            df.write.parquet(f"{folder}/{SLICE_PREFIX}{first_slice_id}")
    receipt_df = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.split(F.lit("\n".join(new_files)), "\n"))
    )
    receipt_df.toDF("file").write.parquet(f"{staged_batch.staging}/{RECEIPT}")
    staged_batch.commit()
