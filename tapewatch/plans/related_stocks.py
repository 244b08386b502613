"""Find stocks with similar behaviour without an all-pairs comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.series import adjusted_closes
from tapewatch.operators.windows import (
    DEFAULT_RULE,
    AnomalyRule,
    detect_anomalous_windows,
)
from tapewatch.plans.inputs import read_ticks
from tapewatch.scaling.components import find_connected_components
from tapewatch.scaling.cosine import find_similar_pairs
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.set_overlap import find_overlapping_sets, build_token_sets
from tapewatch.sinks.scratch import materialize


def _build_anomaly_sets(
    spark: SparkSession, data_dir: str, rule: AnomalyRule, min_size: int
) -> DataFrame:
    anomalies = detect_anomalous_windows(read_ticks(spark, data_dir), rule)
    return build_token_sets(
        anomalies.select("stock", F.unix_date("start_date")), min_size
    )


def co_anomaly_pairs(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    min_shared: int = 6,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Find all pairs of stocks that are repeatedly anomalous in the same windows.

    A pair must share at least ``min_shared`` anomalous windows, with a Jaccard similarity of at least ``min_overlap``.
    """
    pairs = find_overlapping_sets(
        _build_anomaly_sets(spark, data_dir, rule, min_shared), min_shared, min_overlap
    )
    return pairs.toDF("stock_a", "stock_b", "shared_windows", "overlap")


def co_anomaly_groups(
    spark: SparkSession,
    data_dir: str,
    rule: AnomalyRule = DEFAULT_RULE,
    min_shared: int = 6,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Group stocks into the connected components of the ``co_anomaly_pairs`` graph.

    Identical window sets are deduplicated before the pair search, and each duplicate is linked to its representative.
    """
    sets = _build_anomaly_sets(spark, data_dir, rule, min_shared)
    distinct_sets = materialize(sets.groupBy("tokens").agg(F.min("item").alias("item")))
    representatives = join_lookup(
        sets, distinct_sets.withColumnRenamed("item", "twin"), ["tokens"]
    ).select("item", "twin")
    pairs = find_overlapping_sets(distinct_sets, min_shared, min_overlap).select(
        "item_a", "item_b"
    )
    edges = pairs.union(representatives.filter(F.col("item") != F.col("twin")))
    return find_connected_components(edges).toDF("stock", "group_stock", "group_size")


def approx_similar_stocks(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.9,
    min_returns: int = 60,
) -> DataFrame:
    """Find pairs of stocks with similar daily log returns. The search is approximate; cosine similarities are exact."""
    returns = adjusted_closes(read_ticks(spark, data_dir)).filter(
        F.col("log_return").isNotNull()
    )
    entries = returns.select("stock", F.unix_date("trade_date"), "log_return")
    return find_similar_pairs(entries, min_similarity, min_returns).toDF(
        "stock_a", "stock_b", "similarity"
    )
