"""Candidate generation for similarity search: compare only items that share a selective signature."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import materialize

TILE_ROWS = 1024


def self_join_on_signature(
    signatures: DataFrame,
    predicate: Callable[[Column, Column], Column],
    left_filter: Column | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return pairs of ``item`` rows, as structs ``a`` and ``b``, that share a ``signature`` and satisfy ``predicate``.

    Only rows matching ``left_filter`` are used as ``a``. ``predicate`` is evaluated in the join, so rejected pairs are
    never emitted. Hot signatures are split into tiles of about ``tile_rows`` rows per side, which bounds the work per
    join key without dropping any pairs.
    """
    left_filter = F.lit(True) if left_filter is None else left_filter
    tile_counts = signatures.groupBy("signature").agg(
        F.ceil(F.count_if(left_filter) / tile_rows).alias("tiles_a"),
        F.ceil(F.count("*") / tile_rows).alias("tiles_b"),
    )
    hot_signatures = materialize(tile_counts.filter(F.col("tiles_b") > 1))
    tiled = join_lookup(signatures, hot_signatures, ["signature"], "left").fillna(
        {"tiles_a": 1, "tiles_b": 1}
    )
    payload = F.struct(*[name for name in signatures.columns if name != "signature"])

    def build_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_id = F.pmod(F.xxhash64("item"), F.col(f"tiles_{side}")).alias(
            f"tile_{side}"
        )
        other_tile_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"tiles_{other_side}") - 1)
        ).alias(f"tile_{other_side}")
        return df.select("signature", tile_id, other_tile_ids, payload.alias(side))

    left = build_side(tiled.filter(left_filter), "a", "b")
    right = build_side(tiled.filter(F.col("tiles_a") > 0), "b", "a")
    matches = left.join(right.hint("merge"), ["signature", "tile_a", "tile_b"])
    return matches.filter(predicate(F.col("a"), F.col("b"))).select("a", "b")
