"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Follows Ugander and Backstrom (WSDM 2013). Linked documents start evenly distributed. Each iteration uses joins to find
the shard with the most neighbours of each document, then approves as many moves as shard capacity allows.
Unlinked documents do not affect the edge cut, so they are assigned last to balance the shard sizes.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapewatch.llm.staging import stage, staged_result
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.running import with_offsets

# Moves are approved in groups. Only group sizes are collected: at most GAIN_LEVELS * max(MOVE_GROUPS, shards**2) rows.
MAX_SHARDS = 512
GAIN_LEVELS = 4
MOVE_GROUPS = 2**16

# Unlinked documents above this fraction of the mean shard size are assigned first, so smaller ones can fill the gaps.
LARGE_DOC_FRACTION = 0.02


def build_star_edges(rows: DataFrame, group_col: str) -> DataFrame:
    """Link each ``doc_id`` to the minimum id in its ``group_col`` group. A star graph avoids all-pairs edges."""
    members = rows.select("doc_id", F.col(group_col).alias("group"))
    centres = members.groupBy("group").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("members")
    )
    centres = stage(centres.filter(F.col("members") > 1).drop("members"))
    return (
        join_lookup(members, centres, ["group"])
        .filter(F.col("doc_id") != F.col("centre"))
        .select("doc_id", "centre")
    )


@staged_result
def assign_shards(
    rows: DataFrame,
    links: DataFrame,
    shards: int,
    tolerance: float = 0.05,
    max_steps: int = 10,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it (consecutive from 0, ordered by ``doc_id``).

    ``rows`` must have ``doc_id`` and ``size``, and ``links`` is an edge list with two id columns. No move takes a shard
    further than ``tolerance`` from the mean size, so a group too large for one shard is split. Any further imbalance
    arises only because documents are indivisible.

    Every row is assigned, and rows that share a linked id are co-located. Rows with a null id are treated as unlinked,
    and sizes that are null or below 1 are treated as 1. Self-loops and edges to null or unknown ids are ignored, and
    edges are deduplicated. Ties go to the lower shard id. Existing ``shard`` and ``slot`` columns are overwritten;
    other columns are preserved. Empty input returns an empty result.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    size = F.greatest(F.col("size").cast("long"), F.lit(1)).alias("size")
    docs = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col("doc_id").alias("node"), size
    )
    mean_load = (docs.agg(F.sum("size")).first()[0] or 0) / shards
    # Even if all other shards are filled to this capacity, the last one stays within the tolerance.
    capacity = mean_load * (1 + tolerance / max(shards - 1, 1))

    pairs = links.toDF("node", "other").filter(F.col("node") != F.col("other"))
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    edges = stage(pairs.select(F.inline(both_directions)).distinct())
    placement = _propagate_labels(
        _build_initial_placement(docs, edges, shards),
        edges,
        shards,
        capacity,
        max_steps,
    )

    docs = stage(join_lookup(docs, placement.select("node", "shard"), ["node"], "left"))
    assigned = stage(
        _assign_to_least_loaded(
            docs, shards, LARGE_DOC_FRACTION * mean_load
        ).withColumn("one", F.lit(1))
    )
    indexed = with_offsets(assigned, ["shard"], ["node", "size"], "one")
    return indexed.select("row.*", "shard", F.col("offset").alias("slot"))


def _assign_by_capacity(docs: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Order ``docs`` by hash and split them by cumulative size into one ``shard`` per entry in ``capacities``."""
    ordered = with_offsets(
        docs.withColumn("lot", F.xxhash64("node")), [], ["lot", "node", "size"], "size"
    )
    midpoint = F.col("offset") + F.col("size") / 2
    bounds = F.lit([float(bound) for bound in accumulate(capacities[:-1])]).cast(
        "array<double>"
    )
    return ordered.withColumn(
        "shard", F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    ).drop("lot", "offset")


def _build_initial_placement(
    docs: DataFrame, edges: DataFrame, shards: int
) -> DataFrame:
    """Return ``node``, ``size``, ``degree`` and the initial ``shard`` for each linked document."""
    sizes = docs.groupBy("node").agg(F.sum("size").alias("size"))
    nodes = stage(
        sizes.join(edges.groupBy("node").agg(F.count("*").alias("degree")), "node")
    )
    placement = _assign_by_capacity(
        nodes, [(nodes.agg(F.sum("size")).first()[0] or 0) / shards] * shards
    )
    # Seed the largest hubs in separate shards so that their neighbours don't compete for the same shard.
    hubs = nodes.filter(F.col("degree") > shards).orderBy(
        F.desc(F.col("degree") * F.col("size").cast("double")), "node"
    )
    if hub_ids := [hub.node for hub in hubs.limit(shards).collect()]:
        hub_shard = F.nullifzero(F.array_position(F.lit(hub_ids), F.col("node"))) - 1
        placement = placement.withColumn(
            "shard", F.coalesce(hub_shard.cast("int"), "shard")
        )
    return stage(placement)


def _compute_shard_loads(placement: DataFrame) -> Counter:
    return Counter(dict(placement.groupBy("shard").agg(F.sum("size")).collect()))


def _propagate_labels(
    placement: DataFrame, edges: DataFrame, shards: int, capacity: float, max_steps: int
) -> DataFrame:
    loads = _compute_shard_loads(placement)
    excluded_shards = set()
    for step in range(max_steps):
        moves = stage(
            _propose_moves(placement, edges, excluded_shards, step).withColumns(
                _move_group_columns(shards, step)
            )
        )
        groups = (
            moves.groupBy("lot", "shard", "target", "level", "crowd")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        approved_ids, saturated_shards = _approve_moves(groups, loads, capacity)
        if not approved_ids and saturated_shards <= excluded_shards:
            break
        # Exclude shards that rejected most moves as targets for one step, so linked documents can move out instead.
        excluded_shards = (
            saturated_shards if approved_ids else excluded_shards | saturated_shards
        )
        if approved_ids:
            approved_groups = placement.sparkSession.createDataFrame(
                pa.table({"lot": pa.array(approved_ids, pa.int64())})
            )
            approved_moves = moves.join(F.broadcast(approved_groups), "lot").select(
                "node", "target"
            )
            placement = placement.join(approved_moves, "node", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
            placement = stage(placement.drop("target"))
    return placement


def _propose_moves(
    placement: DataFrame, edges: DataFrame, excluded_shards: Collection[int], step: int
) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference.

    Neighbours that move simultaneously could oscillate indefinitely. If one would leave the other's target shard, only
    the one with the lower degree moves. Each step therefore reduces the edge cut by at least the sum of its gains.
    """
    neighbours = join_lookup(
        edges,
        placement.select(F.col("node").alias("other"), F.col("shard").alias("target")),
        ["other"],
    )
    votes = neighbours.groupBy("node", "target").agg(
        F.count("*").alias("votes"), F.min("other").alias("leader")
    )
    is_current = F.col("target") == F.col("shard")
    is_eligible = ~F.col("target").isin(*excluded_shards)
    candidate = F.struct(
        "votes", (-F.col("target")).alias("lower_first"), "target", "leader"
    )
    best_targets = votes.join(placement, "node").groupBy(
        "node", "size", "degree", "shard"
    )
    best_targets = best_targets.agg(
        F.max(F.when(is_eligible, candidate)).alias("best"),
        F.sum(F.when(is_current, F.col("votes"))).alias("own"),
    )
    gain = (F.col("best.votes") - F.zeroifnull("own")).alias("gain")
    priority = F.struct(
        "degree", F.xxhash64(F.lit(step), "node").alias("draw"), "node"
    ).alias("turn")
    proposals = stage(
        best_targets.select(
            "node", "size", "shard", "best.target", "best.leader", gain, priority
        ).filter("gain > 0")
    )

    neighbour_moves = proposals.select("node", "shard", "target", "turn").toDF(
        "other", "leaves", "enters", "rival_turn"
    )
    neighbour_moves = join_lookup(edges, neighbour_moves, ["other"]).groupBy(
        F.col("node").alias("beside"), "leaves", "enters"
    )
    neighbour_moves = neighbour_moves.agg(F.min("rival_turn").alias("rival_turn"))
    has_conflict = (F.col("leaves") == F.col("target")) | (
        F.col("enters") == F.col("shard")
    )
    should_defer = (
        (F.col("beside") == F.col("node"))
        & has_conflict
        & (F.col("rival_turn") < F.col("turn"))
    )
    return proposals.join(neighbour_moves, should_defer, "left_anti").drop("turn")


def _move_group_columns(shards: int, step: int) -> dict[str, Column]:
    """Build columns that group moves by source, target, gain level and hash buckets of ``leader`` and ``node``."""
    n_buckets = max(1, int(MOVE_GROUPS**0.5) // shards)
    gain_level = F.least(F.floor(F.log2("gain")), F.lit(GAIN_LEVELS - 1))
    leader_bucket, node_bucket = (
        F.pmod(F.xxhash64(F.lit(step), F.lit(name), name), n_buckets)
        for name in ("leader", "node")
    )
    return {
        "level": gain_level,
        "crowd": leader_bucket,
        "lot": F.xxhash64("shard", "target", gain_level, leader_bucket, node_bucket),
    }


def _approve_moves(
    groups: Sequence[Row], loads: Counter, capacity: float
) -> tuple[list[int], set[int]]:
    """Return approved move group ids and the shards that rejected most incoming load. Updates ``loads`` in place.

    All groups are approved initially so that full shards can exchange documents. Overloaded shards then reject groups,
    lowest gain first. Ties are rejected from the largest leader bucket (``crowd``), which keeps small clusters intact.
    """
    limits = {group.target: max(capacity, loads[group.target]) for group in groups}
    requested_loads = Counter()
    bucket_sizes = Counter()
    incoming = defaultdict(list)
    for group in groups:
        requested_loads[group.target] += group.size
        bucket_sizes[group.target, group.crowd] += group.size
        loads.update({group.target: group.size, group.shard: -group.size})
    for group in sorted(
        groups,
        key=lambda group: (
            -group.level,
            bucket_sizes[group.target, group.crowd],
            group.lot,
        ),
    ):
        incoming[group.target].append(group)
    while overloaded_shards := [
        shard for shard in sorted(limits) if loads[shard] > limits[shard]
    ]:
        for shard in overloaded_shards:
            while loads[shard] > limits[shard]:
                group = incoming[shard].pop()
                loads.update({group.target: -group.size, group.shard: group.size})
    saturated_shards = {
        shard
        for shard, approved in incoming.items()
        if 2 * sum(group.size for group in approved) < requested_loads[shard]
    }
    return [
        group.lot for approved in incoming.values() for group in approved
    ], saturated_shards


def _assign_to_least_loaded(
    docs: DataFrame, shards: int, large_doc_threshold: float
) -> DataFrame:
    """Distribute unassigned documents across the least-loaded shards, large documents first."""
    assigned = docs.filter(F.col("shard").isNotNull())
    unassigned = docs.filter(F.col("shard").isNull())
    is_large = F.col("size") > large_doc_threshold
    total_sizes = unassigned.agg(
        F.sum(F.when(is_large, F.col("size"))), F.sum(F.when(~is_large, F.col("size")))
    ).first()
    for total_size, condition in zip(total_sizes, (is_large, ~is_large)):
        if total_size:
            load_by_shard = _compute_shard_loads(assigned)
            loads = [load_by_shard[shard] for shard in range(shards)]
            target_load = min(
                (total_size + prefix_sum) / count
                for count, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
            )
            assigned = assigned.unionByName(
                _assign_by_capacity(
                    unassigned.filter(condition),
                    [max(target_load - load, 0) for load in loads],
                )
            )
    return assigned
