"""An exact similarity self-join in the metric space of sets under the Jaccard distance.

Pivots partition a region into Voronoi cells, with each set assigned to its nearest pivot. If two sets within radius
``r`` are in different cells, the triangle inequality puts each at most ``2r`` further from the other's pivot than from
its own. Each set is therefore replicated to every earlier cell whose pivot is within that window, so every matching
pair shares a cell. Cells are partitioned recursively: by Spark until each fits in a task, then within the task until
they reach leaf size (Jacox and Samet, TODS 2008; Das Sarma et al., VLDB 2014).

A dense cluster of near-duplicates falls entirely inside every window, so such a region is joined tile by tile. Most of
it is already connected through its pivots, so when only connected components are needed, just the sets outside its
largest component are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    from_binary_rows,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64_finalise,
)
from tapewatch.llm.shingles import Sets
from tapewatch.llm.staging import stage, staged_result, task_count
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.lookup import join_lookup

NUM_PIVOTS = 8
LEAF_SETS = 16

# The cost of a set is its shingle count plus this fixed overhead.
SET_COST = 256
TASK_COST = 2**21

# A split is accepted if its cells contain at most this fraction of the region's pairs.
SPLIT_RATIO_THRESHOLD = 0.75

# Windows are widened by this tolerance so that rounding errors can't drop a set on the boundary.
FLOAT_TOLERANCE = 1e-9

EDGE_SCHEMA = "left bigint, right bigint"


@dataclass(frozen=True)
class _MetricSpace:
    """Executor-side join logic. With ``spanning``, sets already known to be connected aren't compared."""

    percent: int
    spanning: bool

    def is_link(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (size_sums - overlaps)

    def cells(self, sets: Sets, pivots: Sets) -> tuple[np.ndarray, np.ndarray]:
        """Return two (pivot, set) masks: whether the set belongs in the pivot's cell, and whether the two match."""
        overlaps = np.array(
            [sets.overlaps(pivots.member(pivot)) for pivot in range(len(pivots.sizes))]
        )
        size_sums = pivots.sizes[:, None] + sets.sizes
        distance = 1 - overlaps / (size_sums - overlaps)
        in_window = (
            distance - distance.min(axis=0)
            <= 2 * (1 - self.percent / 100) + FLOAT_TOLERANCE
        )
        is_nearest_or_earlier = np.arange(len(overlaps))[:, None] <= distance.argmin(
            axis=0
        )
        return in_window & is_nearest_or_earlier, self.is_link(overlaps, size_sums)

    def assign(self, tile: pa.Table, pivots: pa.Table) -> pa.Table:
        """Pair each set in a tile of a large region with every pivot that it matches or whose cell it belongs in."""
        pivots = pivots.sort_by("key")
        in_cell, is_link = self.cells(
            _decode_shingle_sets(tile), _decode_shingle_sets(pivots)
        )
        pivot, member = np.nonzero(in_cell | is_link)
        rows = (
            tile.select(["region", "key", "cost"])
            .take(member)
            .append_column("pivot", pivots["key"].take(pivot))
        )
        rows = rows.append_column("in_cell", pa.array(in_cell[pivot, member]))
        return rows.append_column("is_link", pa.array(is_link[pivot, member]))

    def join(self, region: pa.Table) -> pa.Table:
        """Return the edges in a region that fits in one task. Sets with the same ``label`` are already connected."""
        region = region.sort_by("key")
        keys = region["key"].to_numpy()
        labels = region["label"].to_numpy().copy()
        edges = [
            np.empty((2, 0), int),
            *self._descend(
                _decode_shingle_sets(region), np.arange(len(keys)), labels, depth=0
            ),
        ]
        return pa.table(list(keys[np.hstack(edges)]), ["left", "right"])

    def _descend(
        self, sets: Sets, members: np.ndarray, labels: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        if (labels[members] == labels[members[:1]]).all():
            return
        if len(members) > LEAF_SETS:
            pivots = np.argsort(
                splitmix64_finalise(members.astype(np.uint64) + (depth << 32))
            )[:NUM_PIVOTS]
            in_cell, is_link = self.cells(sets, sets.take(pivots))
            for pivot, match_mask in zip(members[pivots], is_link):
                yield self._connect(pivot, members[match_mask], labels)
            if (in_cell.sum(axis=1) ** 2).sum() <= SPLIT_RATIO_THRESHOLD * len(
                members
            ) ** 2:
                for cell in map(np.flatnonzero, in_cell):
                    yield from self._descend(
                        sets.take(cell), members[cell], labels, depth + 1
                    )
                return
        yield from self._sweep(sets, members, labels)

    def _sweep(
        self, sets: Sets, members: np.ndarray, labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compare each set outside the largest component with all sets sharing a shingle, using an inverted index."""
        order, sizes = np.argsort(sets.values), sets.sizes
        shingles = sets.values[order]
        postings = offsets_to_row_indices(sets.offsets)[order]
        _, first_indices, counts = np.unique(
            labels[members], return_index=True, return_counts=True
        )
        largest_component_member = members[first_indices[counts.argmax()]]
        for index, member in enumerate(members):
            if labels[member] != labels[largest_component_member]:
                starts, stops = (
                    np.searchsorted(shingles, sets.member(index), side)
                    for side in ("left", "right")
                )
                overlaps = np.bincount(
                    postings[concat_ranges(starts, stops - starts)],
                    minlength=len(members),
                )
                yield self._connect(
                    member,
                    members[self.is_link(overlaps, sizes + sizes[index])],
                    labels,
                )

    def _connect(
        self, member: int, neighbours: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        neighbours = neighbours[labels[neighbours] != labels[member]]
        if self.spanning and len(neighbours):
            components, first_indices = np.unique(labels[neighbours], return_index=True)
            labels[np.isin(labels, components)] = labels[member]
            neighbours = neighbours[first_indices]
        return np.stack([np.full(len(neighbours), member), neighbours])


def _decode_shingle_sets(rows: pa.Table) -> Sets:
    return Sets(*from_binary_rows(rows["shingles"], np.uint64))


@staged_result
def metric_join(
    sets: DataFrame, percent: int, spanning: bool, task_cost: int = TASK_COST
) -> DataFrame:
    """Return key pairs ``left < right`` whose sets share a region and have a Jaccard similarity of ``percent`` or more.

    ``sets`` has ``region``, ``key`` and ``shingles``, a non-empty ascending array of 64-bit hashes encoded as binary.
    With ``spanning``, edges between already connected sets may be omitted. ``task_cost`` is an approximate limit on the
    number of shingles per task.
    """
    space = _MetricSpace(percent, spanning)
    edge_dfs = []
    cost = (F.length("shingles") / 8 + SET_COST).cast("long").alias("cost")
    df = stage(sets.select("region", "key", "shingles", cost))
    while True:
        regions = df.groupBy("region").agg(
            F.sum("cost").alias("total"), F.count("*").alias("sets")
        )
        large_regions = stage(
            regions.filter((F.col("total") > task_cost) & (F.col("sets") > 2)).drop(
                "sets"
            )
        )
        small_region_sets = join_lookup(
            df, large_regions, ["region"], "left_anti"
        ).withColumn("label", F.col("key"))
        edge_dfs.append(_join_within_groups(small_region_sets, space, ["region"]))
        if large_regions.isEmpty():
            break
        df = join_lookup(df, large_regions, ["region"])
        assigned = stage(_assign_to_pivots(df, space, task_cost, seed=len(edge_dfs)))
        edge_dfs.append(assigned.filter("is_link").select("key", "pivot"))

        cell_members = assigned.filter("in_cell")
        cells = cell_members.groupBy("region", "pivot").agg(F.sum("cost").alias("cost"))
        pair_costs = (
            cells.groupBy("region")
            .agg(F.sum(F.pow("cost", 2)).alias("pairs"))
            .join(large_regions, "region")
        )
        splittable = stage(
            pair_costs.filter(
                F.col("pairs") <= SPLIT_RATIO_THRESHOLD * F.pow("total", 2)
            ).select("region")
        )
        if splittable.count() < large_regions.count():
            edge_dfs.append(
                _join_tiles(
                    join_lookup(df, splittable, ["region"], "left_anti"),
                    edge_dfs[-1],
                    space,
                    task_cost,
                )
            )
        cell_members = (
            join_lookup(cell_members, splittable, ["region"])
            .select("region", "key", "pivot")
            .distinct()
        )
        df = df.join(cell_members, ["region", "key"])
        df = stage(
            df.select(
                F.xxhash64("region", "pivot").alias("region"), "key", "shingles", "cost"
            )
        )

    edges = reduce(DataFrame.union, edge_dfs).filter(F.col("left") != F.col("right"))
    return (
        edges.select(F.least("left", "right"), F.greatest("left", "right"))
        .toDF("left", "right")
        .distinct()
    )


def _join_within_groups(
    df: DataFrame, space: _MetricSpace, group_cols: list[str]
) -> DataFrame:
    groups = (
        df.select(*group_cols, "key", "label", "shingles")
        .repartition(task_count(df), *group_cols)
        .groupBy(*group_cols)
    )
    return groups.applyInArrow(lambda region: space.join(region), EDGE_SCHEMA)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _assign_to_pivots(
    df: DataFrame, space: _MetricSpace, task_cost: int, seed: int
) -> DataFrame:
    """Sample pivots per region, replicate them to each of its hash-partitioned tiles, and assign the sets to them."""
    n_tiles = F.ceil(F.col("total") / task_cost)
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64(F.lit(seed), "key"))
    )
    pivots = (
        df.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= NUM_PIVOTS)
        .dropDuplicates(["region", "key"])
    )
    pivots = (
        stage(pivots)
        .withColumn("tile", _explode_range(n_tiles))
        .groupBy("region", "tile")
    )
    tiled = df.withColumn("tile", F.pmod(F.xxhash64("key"), n_tiles)).groupBy(
        "region", "tile"
    )
    schema = "region bigint, key bigint, cost bigint, pivot bigint, in_cell boolean, is_link boolean"
    return tiled.cogroup(pivots).applyInArrow(
        lambda tile, tile_pivots: space.assign(tile, tile_pivots), schema
    )


def _join_tiles(
    df: DataFrame, known_edges: DataFrame, space: _MetricSpace, task_cost: int
) -> DataFrame:
    """Join tile pairs in regions that pivots can't split, skipping pairs within a region's largest component."""
    labelled = df.withColumn("label", F.col("key"))
    if space.spanning:
        components = find_connected_components(known_edges).select(
            F.col("node").alias("key"), "least_node"
        )
        labelled = df.join(components, "key", "left").withColumn(
            "label", F.coalesce("least_node", "key")
        )
    labelled = stage(labelled)
    costs = labelled.groupBy("region", "label").agg(F.sum("cost").alias("cost"))
    layout = costs.groupBy("region").agg(
        F.max(F.struct("cost", "label"))["label"].alias("largest"),
        F.ceil(2 * (F.sum("cost") - F.max("cost")) / task_cost).alias("open_tiles"),
        F.ceil(2 * F.max("cost") / task_cost).alias("settled_tiles"),
    )
    is_probe = F.col("label") != F.col("largest")
    n_probe_tiles = F.col("open_tiles")
    n_largest_tiles = F.col("settled_tiles")
    tile = F.when(is_probe, F.pmod(F.xxhash64("key"), n_probe_tiles)).otherwise(
        n_probe_tiles + F.pmod(F.xxhash64("key"), n_largest_tiles)
    )
    tiled = join_lookup(
        labelled, stage(layout.filter(n_probe_tiles > 0)), ["region"]
    ).withColumn("tile", tile)
    tiled = tiled.withColumn(
        "partner",
        _explode_range(
            F.when(is_probe, n_probe_tiles + n_largest_tiles).otherwise(n_probe_tiles)
        ),
    )
    tiled = tiled.withColumns(
        {"first": F.least("tile", "partner"), "second": F.greatest("tile", "partner")}
    )
    return _join_within_groups(tiled, space, ["region", "first", "second"])
