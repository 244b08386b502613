"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component's ``least_node`` and ``size``.

    In each iteration, every node follows its minimum-hash neighbour for two hops and takes the lower-hash of the two
    nodes reached as its label. Nodes with the same label are then merged. The graph shrinks by a constant factor per
    iteration regardless of topology, so a long chain needs a logarithmic number of progressively cheaper iterations,
    and a star needs one. A node with only a self-loop forms a singleton component.
    """
    edge_list = edge_list.toDF("node", "other")
    symmetric = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    edges = materialize(edge_list.select(F.inline(symmetric)))

    label_mappings = []
    while True:
        label_mappings.append(
            materialize(_choose_labels(edges, seed=len(label_mappings)))
        )
        edges = materialize(_contract_edges(edges, label_mappings[-1]))
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = join_lookup(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = materialize(
            resolved.select("node", F.coalesce("final", "label").alias("label"))
        )

    components = labels.groupBy("label").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, ["label"]).select(
        "node", "least_node", "size"
    )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(column: str):
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("name")
        )

    min_hash_neighbour = F.min(
        F.when(F.col("node") != F.col("other"), rank_by_hash("other"))
    )["name"]
    one_hop = edges.groupBy("node").agg(
        F.coalesce(min_hash_neighbour, "node").alias("neighbour")
    )
    two_hop = join_lookup(one_hop, one_hop.toDF("neighbour", "beyond"), ["neighbour"])
    return two_hop.select(
        "node",
        F.least(rank_by_hash("neighbour"), rank_by_hash("beyond"))["name"].alias(
            "label"
        ),
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicates.

    Each pass relabels one endpoint and swaps the two. Edges are symmetric, so both passes have the same hot keys.
    """
    contracted = edges
    for _ in range(2):
        labelled = join_lookup(contracted, labels, ["node"], keys_like=edges)
        contracted = labelled.select(
            F.col("other").alias("node"), F.col("label").alias("other")
        )
    return contracted.filter(F.col("node") != F.col("other")).distinct()
