"""Quote validation and parsing, for both raw text lines and typed archive ticks."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.dates import DATE_PATTERN, FIRST_DATE
from tapewatch.functions.text import split_leading_fields
from tapewatch.scaling.latest import get_latest_by_key

# A quote line consists of a timestamp, these six numeric fields, the stock, and optional trailing fields.
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, "adj_close", "volume")

# Loose format check: six consecutive unsigned decimals anywhere after the date. (?d) makes \n the only line terminator.
QUOTE_LINE_PATTERN = r"(?d)^\d{4}-\d{2}-\d{2}T.*,(\d+(\.\d+)?,){6}.+$"
NUMERIC_FIELDS_PATTERN = rf"\A{DATE_PATTERN}T[^,]*," + r"\d+(?:,|\.\d+,)" * len(
    NUMERIC_COLUMNS
)
ALL_FIELDS_PATTERN = rf"{NUMERIC_FIELDS_PATTERN}[^,]"


def _parse_line_date(line: Column) -> Column:
    return F.substring(line, 1, 10).try_cast("date")


def is_quote_line(line: Column) -> Column:
    """Check that a line has a valid date from 1960 on, six unsigned decimals and a stock. Null means invalid."""
    return line.rlike(ALL_FIELDS_PATTERN) & (_parse_line_date(line) >= FIRST_DATE)


def parse_quote_fields(line: Column) -> dict[str, Column]:
    """Parse a line that passes ``is_quote_line`` into typed columns, ignoring the time of day and UTC offset."""
    fields = split_leading_fields(line, len(NUMERIC_COLUMNS) + 2)
    numeric_cols = {
        name: F.get(fields, i).try_cast("double")
        for i, name in enumerate(NUMERIC_COLUMNS, start=1)
    }
    return {
        "trade_date": _parse_line_date(line),
        **numeric_cols,
        "stock": F.get(fields, len(NUMERIC_COLUMNS) + 1),
    }


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Filter to valid quote lines and replace ``line`` with its typed fields."""
    line = F.col("line")
    return (
        lines.filter(is_quote_line(line))
        .withColumns(parse_quote_fields(line))
        .drop("line")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, with the first failed check as ``reason``."""
    line = F.col("line")
    reason = (
        F.when(line.isNull() | ~line.rlike(QUOTE_LINE_PATTERN), "no_match")
        .when(_parse_line_date(line).isNull(), "bad_date")
        .when(~line.rlike(NUMERIC_FIELDS_PATTERN), "bad_number")
        .when(~line.rlike(ALL_FIELDS_PATTERN), "empty_stock")
        .when(_parse_line_date(line) < FIRST_DATE, "before_1960")
    )
    # Fast path: nearly all lines are valid and need only a single regex that never backtracks.
    is_valid = is_quote_line(line) & ~line.contains("\n")
    return lines.withColumn("reason", F.when(is_valid, None).otherwise(reason)).filter(
        F.col("reason").isNotNull()
    )


def _has_required_fields() -> Column:
    """Check that the date, numeric fields and stock are populated.

    The archive always populates the tick id, feed and arrival time. Skipping them here allows column pruning.
    """
    not_null_checks = [
        F.col(name).isNotNull() for name in ("trade_date", *NUMERIC_COLUMNS, "stock")
    ]
    return reduce(and_, not_null_checks) & (F.col("stock") != "")


def _has_valid_amounts() -> Column:
    """Check that no numeric field is negative or infinite. Spark sorts NaN above infinity, so NaN fails too."""
    return (F.least(*NUMERIC_COLUMNS) >= 0) & (F.greatest(*NUMERIC_COLUMNS) < math.inf)


def is_valid_tick() -> Column:
    """Check that a tick has no null column, a stock, a date from 1960 on, and six finite, non-negative numbers."""
    return (
        _has_required_fields()
        & _has_valid_amounts()
        & (F.col("trade_date") >= FIRST_DATE)
    )


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that pass ``is_valid_tick``."""
    return ticks.filter(is_valid_tick())


def tick_error_reason() -> Column:
    """Return the reason for a tick's first failed validity or price consistency check, or null if all pass."""
    low = F.col("low_price")
    high = F.col("high_price")
    return (
        F.when(~_has_required_fields(), "missing")
        .when(~_has_valid_amounts(), "bad_number")
        .when(F.col("trade_date") < FIRST_DATE, "before_1960")
        .when(F.least(*PRICE_COLUMNS) == 0, "zero_price")
        .when(high < low, "high_below_low")
        .when(
            ~F.col("open_price").between(low, high)
            | ~F.col("close_price").between(low, high),
            "outside_range",
        )
    )


def get_latest_daily_quotes(quotes: DataFrame, arrival: str = "tick_id") -> DataFrame:
    """Deduplicate to the latest quote per stock and day by ``arrival``, so corrections replace earlier quotes."""
    keys = ["stock", "trade_date"]
    return get_latest_by_key(
        quotes.select(*keys, *NUMERIC_COLUMNS, arrival), keys, [arrival]
    ).drop(arrival)
