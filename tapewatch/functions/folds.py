"""Aggregators whose partial results can be merged.

The same definition works for a ``groupBy``, a running total, and merging a micro-batch into a stored table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregation: ``aggregate`` reduces a column and ``combine`` merges two values. Both ignore nulls."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)
SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))

Aggregators = Mapping[str, Aggregator]


def build_agg_exprs(aggregators: Aggregators) -> list[Column]:
    """Build one aggregate expression per column, aliased to that column's name."""
    return [
        aggregator.aggregate(name).alias(name)
        for name, aggregator in aggregators.items()
    ]


def elementwise_aggregator(aggregator: Aggregator, size: int) -> Aggregator:
    """Return an element-wise version of ``aggregator`` for arrays of length ``size``."""
    return Aggregator(
        lambda arrays: F.array(
            *[aggregator.aggregate(F.get(arrays, index)) for index in range(size)]
        ),
        lambda left, right: F.coalesce(
            F.zip_with(left, right, lambda a, b: aggregator.combine(a, b)), left, right
        ),
    )
