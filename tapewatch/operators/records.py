"""Serialization of rows to key-value topic records, and deserialization of records to typed columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import DATE_PATTERN, parse_iso_date, format_year_month
from tapewatch.functions.evaluation import prevent_filter_pushdown
from tapewatch.functions.text import line_hash
from tapewatch.operators.monthly import monthly_summary
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.running import with_offsets

# Record key formats: yyyy-MM;stock;name and stock;name;start;end. Only the name may contain a semicolon.
MONTHLY_KEY_PATTERN = r"(?s)\A(\d{4}-\d{2});([^;]*);(.*)\z"
ANOMALY_KEY_PATTERN = rf"(?s)\A([^;]*);(.*);({DATE_PATTERN});({DATE_PATTERN})\z"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LINES_PER_BLOCK = 2**16


@dataclass(frozen=True)
class Document:
    """Schema of a JSON record value: its ordered fields, each of type ``double``, ``string`` or ``date``."""

    members: Mapping[str, str]

    def only(self, *names: str) -> "Document":
        """Return a schema with only the given fields."""
        return Document({name: self.members[name] for name in names})

    def to_json(self) -> Column:
        """Serialize a row to a JSON record value. The row must have a column for each field."""
        return F.to_json(F.struct(*self.members), {"ignoreNullFields": "false"})

    def parse(self, records: DataFrame) -> DataFrame:
        """Add a typed column per field, and flag records as ``usable`` if the key and parsed fields are non-null."""
        # Spark's JSON parser coerces any value to string, so text fields are read as variants and then type-checked.
        ddl_fields = [
            f"{name}: {'double' if dtype == 'double' else 'variant'}"
            for name, dtype in self.members.items()
        ]
        # The parser also stops after the first value. Wrapping the object in an array exposes any trailing content.
        wrapped_json = F.concat(F.lit("["), "record_value", F.lit(",null]"))
        json_array = F.from_json(
            wrapped_json, f"array<struct<{', '.join(ddl_fields)}>>", STRICT_JSON_OPTIONS
        )
        value = F.when(F.size("listed") == 2, F.get("listed", 0))
        fields = F.struct(
            *[
                _cast_json_field(value[name], dtype).alias(name)
                for name, dtype in self.members.items()
            ]
        )
        parsed = records.withColumn(
            "listed", prevent_filter_pushdown(json_array)
        ).withColumn("members", prevent_filter_pushdown(fields))
        is_valid = reduce(
            and_, [F.col(name).isNotNull() for name in ["record_key", *self.members]]
        )
        return parsed.select(*records.columns, "members.*").withColumn(
            "usable", is_valid
        )

    def usable(self, records: DataFrame) -> DataFrame:
        """Return the ``record_key``, ``record_id`` and parsed fields of the valid records."""
        return (
            self.parse(records)
            .filter("usable")
            .select("record_key", "record_id", *self.members)
        )

    def newest(
        self, records: DataFrame, keys: Sequence[str] = ("record_key",)
    ) -> DataFrame:
        """Return the most recently published valid record for each key."""
        return get_latest_by_key(self.usable(records), keys, ["record_id"])


def _cast_json_field(field: Column, dtype: str) -> Column:
    if dtype == "double":
        return field
    # Strings are the only JSON values that can be cast to binary.
    text = field.try_cast("binary").cast("string")
    return parse_iso_date(text) if dtype == "date" else text


# Value schemas of the two output topics.
MONTHLY_DOCUMENT = Document(
    {
        "close_avg": "double",
        "low": "double",
        "high": "double",
        "volume_sum": "double",
        "year": "string",
        "month": "string",
        "stock": "string",
        "stock_name": "string",
    }
)
ANOMALY_DOCUMENT = Document(
    {
        "start_date": "date",
        "end_date": "date",
        "low": "double",
        "high": "double",
        "high_low_diff": "double",
        "stock_name": "string",
    }
)


def monthly_key(period: Column | None = None) -> Column:
    """Build a monthly record key. ``period`` is a ``yyyy-MM`` string and defaults to the month of ``month_start``."""
    return F.concat_ws(
        ";",
        format_year_month("month_start") if period is None else period,
        "stock",
        "stock_name",
    )


def monthly_records(totals: DataFrame) -> DataFrame:
    """Convert monthly totals with stock names to summary rows with ``record_key`` and ``record_value``."""
    kv_cols = {
        "record_key": monthly_key(F.concat_ws("-", "year", "month")),
        "record_value": MONTHLY_DOCUMENT.to_json(),
    }
    return monthly_summary(totals).drop("tick_count").withColumns(kv_cols)


def format_anomalies(anomalies: DataFrame) -> DataFrame:
    """Select the output columns from anomalous windows with stock names."""
    return anomalies.select(
        "stock", "stock_name", "start_date", "end_date", "low", "high", "high_low_diff"
    )


def anomaly_key() -> Column:
    """Build an anomaly record key from the stock, its name and the window bounds."""
    return F.concat_ws(";", "stock", "stock_name", "start_date", "end_date")


def anomaly_records(anomalies: DataFrame) -> DataFrame:
    """Format anomalies and add ``record_key`` and ``record_value``. The stock is serialized only in the key."""
    kv_cols = {"record_key": anomaly_key(), "record_value": ANOMALY_DOCUMENT.to_json()}
    return format_anomalies(anomalies).withColumns(kv_cols)


def extract_anomaly_key_stock() -> Column:
    """Extract the stock from ``record_key``: the text before the first semicolon, or the whole key if it has none."""
    return F.substring_index("record_key", ";", 1).alias("stock")


def split_monthly_key(key: Column) -> Column:
    """Parse a monthly key into a struct of stock, name and period, or null if it is malformed."""
    month, stock, name = (
        F.regexp_extract(key, MONTHLY_KEY_PATTERN, group) for group in (1, 2, 3)
    )
    start = parse_iso_date(F.concat(month, F.lit("-01")))
    return _build_key_struct(stock, name, start, F.add_months(start, 1))


def split_anomaly_key(key: Column) -> Column:
    """Parse an anomaly key into a struct of stock, name and period, or null if it is malformed."""
    stock, name, start, end = (
        F.regexp_extract(key, ANOMALY_KEY_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return _build_key_struct(stock, name, parse_iso_date(start), parse_iso_date(end))


def _build_key_struct(
    stock: Column, name: Column, start: Column, end: Column
) -> Column:
    parts = F.struct(
        stock.alias("stock"),
        name.alias("stock_name"),
        start.alias("start_date"),
        end.alias("end_date"),
    )
    return F.when(start.isNotNull() & end.isNotNull(), parts)


def lines_to_records(
    lines: DataFrame,
    per: Sequence[str] = ("feed_id",),
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Convert non-null lines to records keyed by hash, with a gapless ``record_no`` per feed in file and line order.

    If ``per`` is empty, records are numbered globally across all feeds.

    Files are split into blocks of bounded size. Each block is numbered independently and offset by the row count of
    the preceding blocks, which avoids sorting a whole feed or file in a single task.
    """
    block_keys = [*per, "file_name", "block"]
    blocks = lines.filter(F.col("line").isNotNull()).withColumn(
        "block", F.floor(F.col("line_no") / lines_per_block)
    )
    block_offsets = with_offsets(
        blocks.groupBy(*block_keys).count(), per, ["file_name", "block"], "count"
    )
    index_in_block = (
        F.row_number().over(
            Window.partitionBy(*block_keys).orderBy("line_no", "line_id")
        )
        - 1
    )
    # The window already sorts the lines by block, so a sort-merge join needs no extra work on that side.
    numbered = blocks.withColumn("in_block", index_in_block).join(
        block_offsets.hint("merge"), block_keys
    )
    return numbered.select(
        "feed_id",
        (F.col("offset") + F.col("in_block")).alias("record_no"),
        line_hash(F.col("line")).alias("record_key"),
        F.col("line").alias("record_value"),
    )
