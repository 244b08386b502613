"""Ingestion jobs that publish, load and quarantine delivered quote files and merge them into stored tables.

Functions that take ``lines`` accept either the archive's ``quote_lines`` table or the output of ``read_text_lines``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.dates import year_and_month
from tapewatch.functions.folds import SUM
from tapewatch.operators.monthly import (
    MONTHLY_AGGREGATORS,
    summary_measures,
    monthly_totals,
)
from tapewatch.operators.quotes import (
    NUMERIC_COLUMNS,
    get_latest_daily_quotes,
    parse_quotes,
    rejected_lines,
)
from tapewatch.operators.records import lines_to_records
from tapewatch.plans.inputs import read_quote_lines, read_ticks
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.deliveries import process_new_files
from tapewatch.sinks.scratch import materialize, create_scratch_folder
from tapewatch.sinks.tables import BatchTable, KeyedTable
from tapewatch.sources.archive import read_table
from tapewatch.sources.text_files import read_text_lines, drop_headers
from tapewatch.sources.topics import FolderTopic, Topic

MERGED_TOTALS = {**MONTHLY_AGGREGATORS, "delivered_count": SUM}


def publish_folder(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    header_lines: int = 1,
    feed_id: int = 0,
) -> None:
    """Publish every non-header line of a folder's files, valid or not, in path order and keyed by its hash."""
    topic.publish_in_order(
        lines_to_records(
            drop_headers(read_text_lines(spark, folder, feed_id), header_lines)
        )
    )


def publish_new_files(
    lines: DataFrame, topic: FolderTopic, header_lines: int = 1
) -> None:
    """Publish the files not yet in ``topic``. Record numbers continue from each feed's last record."""

    def publish_batch(new_lines: DataFrame, batch_id: int, receipt: DataFrame) -> None:
        records = lines_to_records(drop_headers(new_lines, header_lines))
        if batch_id:
            next_offsets = materialize(
                topic.read()
                .groupBy("feed_id")
                .agg((F.max("record_no") + 1).alias("earlier"))
            )
            records = join_lookup(
                records, next_offsets, ["feed_id"], "left", keys_like=new_lines
            )
            records = records.withColumn(
                "record_no", F.col("record_no") + F.zeroifnull("earlier")
            )
        topic.publish_in_order(records, receipt=receipt)

    process_new_files(topic, lines, publish_batch)


def quote_files_to_topic(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    header_lines: int = 1,
) -> DataFrame:
    """Publish each delivered quote file exactly once to a folder topic, as keyed records."""
    topic = FolderTopic(spark, destination or create_scratch_folder(spark))
    publish_new_files(read_table(spark, data_dir, "quote_lines"), topic, header_lines)
    return topic.read().drop("batch")


def load_lines(lines: DataFrame, destination: str, header_lines: int = 1) -> DataFrame:
    """Append valid lines from new files to the typed quote table at ``destination`` and return the table."""
    table = BatchTable(lines.sparkSession, destination)

    def load_batch(new_lines: DataFrame, batch_id: int, receipt: DataFrame) -> None:
        quotes = parse_quotes(drop_headers(new_lines, header_lines))
        table.write(
            quotes.select(
                "line_id", "feed_id", "trade_date", *NUMERIC_COLUMNS, "stock"
            ),
            batch_id,
            receipt,
        )

    process_new_files(table, lines, load_batch)
    return table.read()


def quarantine_lines(
    lines: DataFrame, destination: str, header_lines: int = 1
) -> DataFrame:
    """Append invalid lines from new files to the quarantine table at ``destination`` and return the table."""
    table = BatchTable(lines.sparkSession, destination)

    def quarantine_batch(
        new_lines: DataFrame, batch_id: int, receipt: DataFrame
    ) -> None:
        rejected = rejected_lines(drop_headers(new_lines, header_lines))
        table.write(
            rejected.select("line_id", "file_name", "line_no", "line", "reason"),
            batch_id,
            receipt,
        )

    process_new_files(table, lines, quarantine_batch)
    return table.read()


def load_folder(
    spark: SparkSession,
    folder: str,
    destination: str,
    header_lines: int = 1,
    feed_id: int = 0,
) -> DataFrame:
    """Load a folder's new text files into ``quotes`` and ``quarantine`` under ``destination``; return the quotes."""
    quotes_table = BatchTable(spark, f"{destination}/quotes")
    loaded_files = quotes_table.receipts() if quotes_table.has_receipts() else None
    lines = read_text_lines(
        spark, folder, feed_id, quotes_table.batch_count(), known=loaded_files
    )
    # Write the quotes last: their receipt marks a file as processed, so the next run skips it.
    quarantine_lines(lines, f"{destination}/quarantine", header_lines)
    return load_lines(lines, quotes_table.path, header_lines)


def load_quote_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load valid lines from the delivered quote files into a typed table, processing each file exactly once."""
    return load_lines(
        read_quote_lines(spark, data_dir), destination or create_scratch_folder(spark)
    )


def quarantine_quote_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine every invalid quote line with its rejection reason, so that nothing is dropped silently."""
    return quarantine_lines(
        read_quote_lines(spark, data_dir), destination or create_scratch_folder(spark)
    )


def merge_delivery_into_monthly(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the delivered files into the stored monthly totals, writing only the months that they touch.

    The first run stores the totals of the tick archive. ``change`` tells whether deliveries have left a month
    ``unchanged``, have ``updated`` it, or have ``inserted`` it.
    """
    table = KeyedTable(
        spark,
        destination or create_scratch_folder(spark),
        ["stock", "month_start"],
        period="month_start",
    )
    if table.batch_count() == 0:
        table.write(
            monthly_totals(read_ticks(spark, data_dir)).withColumn(
                "delivered_count", F.lit(0).cast("long")
            )
        )

    def merge_batch(new_lines: DataFrame, batch_id: int, receipt: DataFrame) -> None:
        totals = monthly_totals(parse_quotes(new_lines)).withColumn(
            "delivered_count", F.col("tick_count")
        )
        table.merge(totals, MERGED_TOTALS, batch_id, receipt)

    process_new_files(table, read_quote_lines(spark, data_dir), merge_batch)
    delivered = F.col("delivered_count")
    change = (
        F.when(delivered == 0, "unchanged")
        .when(delivered == F.col("tick_count"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *year_and_month(),
        "stock",
        "tick_count",
        *summary_measures(),
        change.alias("change"),
    )


def upsert_daily_quotes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert delivered quotes into a table of the latest quote per stock and day, seeded from the archive."""
    table = KeyedTable(
        spark,
        destination or create_scratch_folder(spark),
        ["stock", "trade_date"],
        period="trade_date",
    )
    if table.batch_count() == 0:
        table.write(get_latest_daily_quotes(read_ticks(spark, data_dir)))

    def upsert_batch(new_lines: DataFrame, batch_id: int, receipt: DataFrame) -> None:
        table.write(
            get_latest_daily_quotes(parse_quotes(new_lines), arrival="line_id"),
            batch_id,
            receipt,
        )

    process_new_files(table, read_quote_lines(spark, data_dir), upsert_batch)
    source = F.when(F.col("batch_id") == 0, "archive").otherwise("delivery")
    return table.read().select(
        "stock", "trade_date", *NUMERIC_COLUMNS, source.alias("source")
    )
