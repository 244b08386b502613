"""Approximate maximum inner product search using beam search over an NN-descent graph (Dong et al., WWW 2011).

Distinct vectors are hash-partitioned into segments of bounded size, each with its own graph. Clusters and duplicates
cannot skew a segment, graph traversal needs no shuffle between hops, and recall doesn't degrade as the table grows. The
trade-off is that each query searches every segment. All segment graphs are refined together by joining each edge to the
neighbours of its destination node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    to_ragged_array,
    offsets_to_row_indices,
)
from tapewatch.llm.staging import stage, staged_result, task_count
from tapewatch.scaling.lookup import join_lookup

SEGMENT_SIZE = 16_384
DEGREE = 16
MAX_STEPS = 5
BEAM_WIDTH = 320

# NN-descent stops once an iteration replaces less than this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.05

NODES_PER_TASK = 2_048
MIN_BLOCK_QUERIES = 512
MAX_BLOCK_BYTES = 32 * 2**20
NUM_ENTRY_POINTS = 256
EXPANSION_BATCH_SIZE = 16


@dataclass(frozen=True)
class NeighbourIndex:
    """``members`` maps each ``vec_id`` to its vector's ``key``. ``segments`` holds the keys, vectors and graphs."""

    members: DataFrame
    segments: DataFrame
    n_segments: int
    dimension: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero ``embedding`` containing no nulls."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    embeddings: DataFrame,
    degree: int = DEGREE,
    segment_size: int = SEGMENT_SIZE,
    max_steps: int = MAX_STEPS,
) -> NeighbourIndex:
    """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``) that has the most common dimension.

    Duplicate vectors share one node. Each task holds one segment: about ``8 * segment_size`` bytes per dimension.
    """
    rows = stage(
        filter_valid_vectors(embeddings).withColumn("key", F.xxhash64("vector"))
    )
    by_length = rows.groupBy(F.size("vector").alias("length"))
    length_counts = by_length.agg(
        F.count("*").alias("n"), F.approx_count_distinct("key")
    )
    dimension, _, n_nodes = length_counts.orderBy(F.desc("n"), "length").first() or (
        0,
        0,
        0,
    )
    rows = rows.filter(F.size("vector") == dimension)
    n_segments = max(1, -(-n_nodes // segment_size))

    def pack_segment(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("key")
        packed = {
            "keys": [nodes["key"].to_numpy().tobytes()],
            "vectors": [to_ragged_array(nodes["vector"])[0].tobytes()],
        }
        return pa.table(
            {"segment": nodes["segment"][:1], "size": [len(nodes)], **packed}
        )

    nodes = (
        rows.select("key", "vector")
        .dropDuplicates(["key"])
        .withColumn("segment", _hash_bucket("key", n_segments))
    )
    vectors = stage(
        nodes.groupBy("segment").applyInArrow(
            pack_segment, "segment int, size bigint, keys binary, vectors binary"
        )
    )
    return NeighbourIndex(
        rows.select("key", "vec_id"),
        _descend(vectors, degree, max_steps),
        n_segments,
        dimension,
    )


def search(
    index: NeighbourIndex, queries: DataFrame, k: int, beam: int | None = BEAM_WIDTH
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for the top ``k`` matches found per query.

    The score is the exact inner product in double precision. A wider ``beam`` improves recall at a higher cost; None
    runs an exhaustive search. A query never matches its own id, and ties go to the smaller id. If there are fewer than
    ``k`` candidates, all are returned. Invalid queries, queries whose dimension differs from the index, and an empty
    index produce no rows. An id with several rows is returned once, with its highest score. Other columns are ignored.
    """
    queries = (
        filter_valid_vectors(queries)
        .filter(F.size("vector") == index.dimension)
        .withColumnRenamed("vec_id", "query_id")
    )
    n_blocks = _query_block_count(index, queries, k)
    replicated_queries = queries.withColumn(
        "block", _hash_bucket("query_id", n_blocks)
    ).withColumn("segment", _explode_bucket_ids(index.n_segments))
    replicated_segments = index.segments.withColumn(
        "block", _explode_bucket_ids(n_blocks)
    )

    def search_block(block: pa.Table, segment: pa.Table) -> pa.Table:
        return _search_segment(block, segment, k + 1, beam and max(beam, k + 1))

    cogrouped = replicated_queries.groupBy("segment", "block").cogroup(
        replicated_segments.groupBy("segment", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id bigint, key bigint, score double"
    )
    by_query = Window.partitionBy("query_id")
    top_candidates = stage(
        _filter_top_k(
            candidates, F.rank().over(by_query.orderBy(F.desc("score"))), k + 1
        ).drop("rank")
    )

    # Among duplicate vectors, only the smallest ids can appear in any query's top k.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    ids = stage(
        _filter_top_k(index.members, duplicate_rank, k + 1)
        .groupBy("key")
        .agg(F.collect_set("vec_id").alias("ids"))
    )
    hits = join_lookup(top_candidates, ids, ["key"]).select(
        "query_id", F.explode("ids").alias("vec_id"), "score"
    )
    hits = hits.filter(F.col("vec_id") != F.col("query_id")).repartition("query_id")
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = _filter_top_k(
        hits, F.row_number().over(by_query.orderBy(F.desc("score"), "vec_id")), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: NeighbourIndex, queries: DataFrame, k: int, beam: int = BEAM_WIDTH
) -> float:
    """Return the graph search's recall@k against an exhaustive search, or 1 if the ground truth is empty."""
    retrieved = search(index, queries, k, beam).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    ground_truth = search(index, queries, k, beam=None).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
    ).first()[0]


def _query_block_count(index: NeighbourIndex, queries: DataFrame, k: int) -> int:
    """Return the fewest query blocks needed for task memory and parallelism, as each block replicates the index."""
    n_queries = queries.count()
    estimated_bytes = 8 * n_queries * (index.dimension + 3 * k)
    blocks_for_parallelism = min(
        task_count(queries) / index.n_segments, n_queries / MIN_BLOCK_QUERIES
    )
    return math.ceil(max(estimated_bytes / MAX_BLOCK_BYTES, blocks_for_parallelism, 1))


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), n_buckets).cast("int")


def _explode_bucket_ids(n_buckets: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))


def _filter_top_k(df: DataFrame, rank: Column, k: int) -> DataFrame:
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _decode_matrix(segment: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(segment[column][0].as_py(), dtype).reshape(
        segment["size"][0].as_py(), -1
    )


@staged_result
def _descend(vectors: DataFrame, degree: int, max_steps: int) -> DataFrame:
    """Run NN-descent to add each segment's ``graph``: ``2 * degree`` neighbours per node, padded with self-loops."""
    node, size = F.col("node"), F.col("size")
    random_neighbours = F.array(
        *[F.pmod(F.xxhash64(node, F.lit(i)), size).cast("int") for i in range(degree)]
    )
    graph = vectors.select(
        "segment", "size", _explode_bucket_ids(size).alias("node")
    ).repartition("segment", "node")
    graph = stage(
        graph.select("segment", "node", random_neighbours.alias("neighbours"))
    )
    partitions = (
        vectors.drop("keys")
        .withColumn("part", _explode_bucket_ids(F.ceil(size / NODES_PER_TASK)))
        .groupBy("segment", "part")
    )

    def update_neighbours(adjacency_lists: pa.Table, segment: pa.Table) -> pa.Table:
        # Use float64, as score differences between near duplicates would be lost to rounding at lower precision.
        return _choose_neighbours(
            adjacency_lists, _decode_matrix(segment, "vectors", np.float64), degree
        )

    for _ in range(max_steps):
        adjacency = stage(_build_adjacency_lists(graph, 2 * degree))
        edges = adjacency.withColumn("part", (node / NODES_PER_TASK).cast("int"))
        # Deduplicate so a segment partition receives each adjacency list once, however many of its nodes reference it.
        destinations = edges.select(
            "segment", "part", F.explode(F.array_append("circle", node)).alias("node")
        ).distinct()
        cogrouped = (
            destinations.join(adjacency, ["segment", "node"])
            .groupBy("segment", "part")
            .cogroup(partitions)
        )
        graph = stage(
            cogrouped.applyInArrow(
                update_neighbours,
                "segment int, node int, neighbours array<int>, replaced bigint",
            )
        )
        if (
            graph.agg(F.avg("replaced")).first()[0] or 0
        ) < CONVERGENCE_THRESHOLD * degree:
            break

    def attach_graph(segment: pa.Table, adjacency_lists: pa.Table) -> pa.Table:
        table = _build_adjacency_table(
            adjacency_lists, segment["size"][0].as_py(), 2 * degree
        )
        return segment.append_column("graph", pa.array([table.tobytes()]))

    by_segment = vectors.groupBy("segment").cogroup(
        _build_adjacency_lists(graph, 2 * degree).groupBy("segment")
    )
    return by_segment.applyInArrow(
        attach_graph,
        "segment int, size bigint, keys binary, vectors binary, graph binary",
    )


def _build_adjacency_table(
    adjacency_lists: pa.Table, n_nodes: int, max_degree: int
) -> np.ndarray:
    """Build an array with one row per node in a segment: its adjacency list, if present, padded with self-loops."""
    table = np.repeat(np.arange(n_nodes, dtype=np.int32)[:, None], max_degree, axis=1)
    neighbours, offsets = to_ragged_array(adjacency_lists["circle"])
    rows = offsets_to_row_indices(offsets)
    table[
        adjacency_lists["node"].to_numpy()[rows], np.arange(len(rows)) - offsets[rows]
    ] = neighbours
    return table


def _build_adjacency_lists(graph: DataFrame, max_degree: int) -> DataFrame:
    """Return each node's adjacency list (``circle``) and out-degree (``own``).

    The list holds the node's forward neighbours, followed by the reverse neighbours that rank it highest.
    """
    edges = graph.select(
        "segment", "node", F.posexplode("neighbours").alias("place", "other")
    )

    def encode_edge(src_col: str, dst_col: str, rank: Column) -> Column:
        return F.struct(
            F.col(src_col).alias("node"),
            (F.shiftleft(rank.cast("long"), 32) + F.col(dst_col)).alias("entry"),
        )

    both_directions = F.array(
        encode_edge("node", "other", F.col("place")),
        encode_edge("other", "node", F.col("place") + max_degree),
    )
    # Edges never cross segments, so the segment size bounds each collected list.
    entries = (
        edges.select("segment", F.inline(both_directions))
        .repartition("segment", "node")
        .groupBy("segment", "node")
    )
    sorted_neighbours = F.transform(
        F.sort_array(F.collect_list("entry")), lambda entry: (entry % 2**32).cast("int")
    )
    out_degree = F.count_if(F.col("entry") < max_degree << 32)
    return entries.agg(
        F.slice(F.array_distinct(sorted_neighbours), 1, max_degree).alias("circle"),
        out_degree.alias("own"),
    )


def _choose_neighbours(
    adjacency_lists: pa.Table, vectors: np.ndarray, degree: int
) -> pa.Table:
    """Select the top ``degree`` neighbours within two hops of each node in a partition.

    ``adjacency_lists`` must cover the partition's nodes and all their neighbours.
    """
    adjacency = _build_adjacency_table(adjacency_lists, len(vectors), 2 * degree)
    partition = adjacency_lists.filter(
        adjacency_lists["node"].to_numpy() // NODES_PER_TASK
        == adjacency_lists["part"].to_numpy()
    )
    is_candidate = np.zeros(len(vectors), bool)
    selected = []
    replaced_counts = []
    for node, out_degree in zip(
        partition["node"].to_pylist(), partition["own"].to_pylist()
    ):
        is_candidate[adjacency[adjacency[node]]] = is_candidate[adjacency[node]] = True
        is_candidate[node] = False
        candidates = np.flatnonzero(is_candidate)
        is_candidate[candidates] = False
        selected.append(
            candidates[
                _top_k_indices(vectors.take(candidates, axis=0) @ vectors[node], degree)
            ]
        )
        replaced_counts.append(
            len(
                set(selected[-1].tolist()).difference(
                    adjacency[node, :out_degree].tolist()
                )
            )
        )
    neighbours = list_array(
        np.concatenate(selected).astype(np.int32),
        lengths_to_offsets([len(row) for row in selected]),
    )
    return pa.table(
        {
            "segment": partition["segment"],
            "node": partition["node"],
            "neighbours": neighbours,
            "replaced": replaced_counts,
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, in descending score order."""
    top = np.argpartition(-scores, k)[:k] if len(scores) > k else np.arange(len(scores))
    return top[np.argsort(-scores[top])]


def _beam_search(
    vectors: np.ndarray, graph: np.ndarray, query: np.ndarray, beam: int
) -> np.ndarray:
    """Keep the top ``beam`` visited nodes, expanding the highest-scoring first until all have been expanded."""
    is_visited, is_expanded = np.zeros((2, len(vectors)), bool)
    # Nodes are numbered in hash order, so the first ones are a random sample.
    nodes = np.arange(min(max(NUM_ENTRY_POINTS, beam), len(vectors)))
    is_visited[nodes], scores = True, vectors[nodes] @ query
    while True:
        top_indices = _top_k_indices(scores, beam)
        nodes = nodes[top_indices]
        scores = scores[top_indices]
        to_expand = nodes[~is_expanded[nodes]][:EXPANSION_BATCH_SIZE]
        if not len(to_expand):
            return nodes
        neighbours = np.sort(graph[to_expand], axis=None)
        unvisited = neighbours[
            ~is_visited[neighbours] & (np.diff(neighbours, prepend=-1) > 0)
        ]
        is_expanded[to_expand] = is_visited[unvisited] = True
        nodes = np.append(nodes, unvisited)
        scores = np.append(scores, vectors.take(unvisited, axis=0) @ query)


def _search_segment(
    queries: pa.Table, segment: pa.Table, k: int, beam: int | None
) -> pa.Table:
    def iter_hits() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if not len(segment):
            return
        keys = _decode_matrix(segment, "keys", np.int64).ravel()
        graph = _decode_matrix(segment, "graph", np.int32)
        vectors = _decode_matrix(segment, "vectors", np.float64)
        query_vectors = to_ragged_array(queries["vector"])[0].reshape(
            -1, vectors.shape[1]
        )
        for query_id, query in zip(queries["query_id"].to_pylist(), query_vectors):
            nodes = (
                _beam_search(vectors, graph, query, beam)
                if beam
                else np.arange(len(vectors))
            )
            # Sum sequentially so that scores don't depend on the BLAS implementation's summation order.
            scores = np.cumsum(vectors[nodes] * query, axis=1)[:, -1]
            is_hit = scores >= scores[_top_k_indices(scores, k)[-1]]
            yield np.full(is_hit.sum(), query_id), keys[nodes[is_hit]], scores[is_hit]

    return pa.table(
        list(map(np.concatenate, zip(*iter_hits()))), ["query_id", "key", "score"]
    )
