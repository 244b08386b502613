"""Last-write-wins deduplication with an explicit ordering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so each task shuffles one row per key and streaming input is supported.
    """
    value_types = {name: dtype for name, dtype in df.dtypes if name not in keys}
    if len(order_by) == 1 and set(value_types.values()) <= FIXED_WIDTH_TYPES:
        # Separate fixed-width columns allow a hash aggregate; a struct forces a sort aggregate.
        return df.groupBy(*keys).agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_types]
        )
    latest = F.max_by(F.struct(*value_types), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")
