"""Cluster stocks by trading profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import relative_range
from tapewatch.plans.inputs import read_ticks
from tapewatch.sinks.scratch import materialize

FEATURES = ["log_close", "log_volume", "mean_range"]


def build_stock_profiles(ticks: DataFrame) -> DataFrame:
    """Aggregate each stock's price level, volume and mean range over ticks with high > 0 and high >= low."""
    valid_ticks = ticks.filter(
        (F.col("high_price") > 0) & (F.col("high_price") >= F.col("low_price"))
    )
    return valid_ticks.groupBy("stock").agg(
        F.log1p(F.avg("close_price")).alias("log_close"),
        F.log1p(F.avg("volume")).alias("log_volume"),
        F.avg(relative_range("low_price", "high_price")).alias("mean_range"),
    )


def stock_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster the stocks by k-means on their standardised profiles, so that alert thresholds can be set per cluster."""
    profiles = materialize(build_stock_profiles(read_ticks(spark, data_dir)))
    feature_stats = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(points)
    return model.transform(points).drop("features")
