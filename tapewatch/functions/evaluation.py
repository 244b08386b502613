"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` or ``select`` so downstream filters don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression. Generators are not inlined.
    """
    return F.explode(F.array(expr))
