"""Tests for detecting gaps in a stock's quote history."""

from datetime import date, timedelta

from tapewatch.operators.gaps import DAYS_PER_MASK, find_quote_gaps
from tests.compare import collect_sorted

MARKET_DAYS = [
    date(1969, 6, 1) + timedelta(days=2 * i) for i in range(4 * DAYS_PER_MASK)
]


def test_finds_gaps_within_at_and_across_bitmask_boundaries(spark):
    boundary = DAYS_PER_MASK
    interior_gaps = {
        "ACROSS": (boundary - 2, 3 * boundary + 1),
        "FIRST": (boundary, boundary),
        "INSIDE": (5, 7),
        "LAST": (boundary - 1, boundary - 1),
    }
    non_gaps = {
        "LISTED_LATE": (0, boundary),
        "DELISTED": (boundary, len(MARKET_DAYS)),
        "NEVER_MISSING": (-1, -1),
    }
    quotes = [
        (stock, day)
        for stock, (first, last) in {**interior_gaps, **non_gaps}.items()
        for i, day in enumerate(MARKET_DAYS)
        if not first <= i <= last
    ]
    assert collect_sorted(
        find_quote_gaps(
            spark.createDataFrame(2 * quotes, "stock string, trade_date date")
        )
    ) == [
        (stock, MARKET_DAYS[first], MARKET_DAYS[last], last - first + 1)
        for stock, (first, last) in interior_gaps.items()
    ]
