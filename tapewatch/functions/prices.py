"""Price expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.folds import MAX, MIN

RANGE_AGGREGATORS = {"low": MIN, "high": MAX}


def relative_range(low_col: str = "low", high_col: str = "high") -> Column:
    """Compute ``(high - low) / high``: null if the high is 0 or infinite, negative if it is below the low."""
    # Replace NaN with null: Spark orders NaN above every number, so it would exceed any threshold.
    return F.nanvl(
        F.try_divide(F.col(high_col) - F.col(low_col), F.col(high_col)), F.lit(None)
    )
