"""Score each quote by its distance from its stock's baseline distribution."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.operators.quotes import get_latest_daily_quotes
from tapewatch.operators.series import stock_date_window
from tapewatch.plans.inputs import read_ticks
from tapewatch.scaling.lookup import join_lookup
from tapewatch.sinks.scratch import materialize

FEATURES = ["swing", "log_return", "log_volume"]
FEATURE_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))

# Price floor that avoids taking the logarithm of 0.
MIN_PRICE = 1e-6

# Ticks scoring above this in the first pass are excluded from the final baseline, so outliers don't mask each other.
OUTLIER_THRESHOLD = 5

# Weight, in ticks, of the market prior when shrinking a stock's covariances. This stabilises short histories.
PRIOR_TICKS = 20

# Added to each variance, so that a constant feature still gives a finite score.
VARIANCE_FLOOR = 1e-6


def _log_price(name: str) -> Column:
    return F.ln(F.greatest(F.col(name), F.lit(MIN_PRICE)))


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Compute each tick's ``swing``, ``log_return`` from the stock's previous daily close (or 0), and ``log_volume``.

    The swing is the signed square root of the log range: roughly symmetric on typical days, but large on extreme ones.
    """
    close = F.nullif(F.col("adj_close"), F.lit(0.0))
    last_close = F.last(close, ignorenulls=True).over(
        stock_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_closes = get_latest_daily_quotes(ticks).select(
        "stock", "trade_date", last_close.alias("previous_close")
    )
    log_range = _log_price("high_price") - _log_price("low_price")
    return join_lookup(ticks, previous_closes, ["stock", "trade_date"]).select(
        "tick_id",
        "stock",
        "trade_date",
        (F.signum(log_range) * F.sqrt(F.abs(log_range))).alias("swing"),
        F.zeroifnull(_log_price("adj_close") - F.ln("previous_close")).alias(
            "log_return"
        ),
        F.log1p("volume").alias("log_volume"),
    )


def compute_baseline_stats(features: DataFrame) -> DataFrame:
    """Compute each stock's feature means ``mean_<i>``, and covariances ``cov_<i><j>`` shrunk towards the market's."""
    stock_stats = features.groupBy("stock").agg(
        F.count("*").alias("ticks"),
        *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(FEATURES)],
        *[
            F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}{j}")
            for i, j in FEATURE_PAIRS
        ],
    )
    stock_stats = materialize(stock_stats)
    market_covariances = stock_stats.agg(
        *[F.zeroifnull(F.avg(f"cov_{i}{j}")) for i, j in FEATURE_PAIRS]
    ).first()
    weight = F.col("ticks") / (F.col("ticks") + PRIOR_TICKS)
    return stock_stats.withColumns(
        {
            f"cov_{i}{j}": weight * F.col(f"cov_{i}{j}")
            + (1 - weight) * prior
            + (VARIANCE_FLOOR if i == j else 0)
            for (i, j), prior in zip(FEATURE_PAIRS, market_covariances)
        }
    )


def _with_residuals(df: DataFrame) -> DataFrame:
    """Add ``residual_<i>`` from regressing each feature on the preceding ones, and set ``cov_<i><i>`` to its variance.

    The residuals are uncorrelated, so the Mahalanobis distance is their Euclidean norm after standardisation.
    """
    df = df.withColumns(
        {
            f"residual_{i}": F.col(name) - F.col(f"mean_{i}")
            for i, name in enumerate(FEATURES)
        }
    )
    for pivot in range(len(FEATURES) - 1):
        slopes = {
            i: F.col(f"cov_{pivot}{i}") / F.col(f"cov_{pivot}{pivot}")
            for i in range(pivot + 1, len(FEATURES))
        }
        residuals = {
            f"residual_{i}": F.col(f"residual_{i}")
            - slopes[i] * F.col(f"residual_{pivot}")
            for i in slopes
        }
        covariances = {
            f"cov_{i}{j}": F.col(f"cov_{i}{j}") - slopes[i] * F.col(f"cov_{pivot}{j}")
            for i, j in FEATURE_PAIRS
            if i > pivot
        }
        df = df.withColumns({**residuals, **covariances})
    return df


def _main_cause() -> Column:
    def named_z_score(i: int, name: str) -> Column:
        abs_z_score = F.abs(F.col(name) - F.col(f"mean_{i}")) / F.sqrt(f"cov_{i}{i}")
        return F.struct(abs_z_score.alias("size"), F.lit(name).alias("name"))

    return F.greatest(*[named_z_score(i, name) for i, name in enumerate(FEATURES)])[
        "name"
    ]


def with_outlier_scores(features: DataFrame, baseline_stats: DataFrame) -> DataFrame:
    """Add each tick's ``score`` against its stock's baseline, and its ``main_cause``."""
    joined = join_lookup(features, baseline_stats, ["stock"]).withColumn(
        "main_cause", _main_cause()
    )
    squared_distance = sum(
        F.pow(f"residual_{i}", 2) / F.col(f"cov_{i}{i}") for i in range(len(FEATURES))
    )
    return _with_residuals(joined).select(
        *features.columns, F.sqrt(squared_distance).alias("score"), "main_cause"
    )


def unusual_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid tick by Mahalanobis distance from its stock's joint distribution of range, return and volume.

    A ``score`` is comparable across stocks of different volatility. Under a normal distribution, one tick in a thousand
    would score above 4. ``main_cause`` names the feature with the largest absolute z-score.
    """
    features = materialize(build_tick_features(read_ticks(spark, data_dir)))
    inliers = with_outlier_scores(features, compute_baseline_stats(features)).filter(
        F.col("score") <= OUTLIER_THRESHOLD
    )
    return with_outlier_scores(features, compute_baseline_stats(inliers))
