"""Toxicity scoring with a recurrent network trained on a bounded sample and applied to every window of each text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.columns import sanitise_text
from tapewatch.llm.staging import stage
from tapewatch.llm.window_model import WindowModel, fit
from tapewatch.sinks.scratch import scratch_scope

THRESHOLD = 0.3
MAX_EXAMPLES = 6_000
MAX_BYTES = 24 * 2**20
STEPS = 400


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
    steps: int = STEPS,
    seed: int = 0,
) -> WindowModel:
    """Train the model on the ``text`` of ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    A seeded hash selects a stratified sample of at most ``max_examples`` untruncated texts and ``max_bytes``, with half
    of each limit per class. Texts are deduplicated. Null labels and labels with no matching document are ignored, and
    conflicting labels resolve to toxic. If either class has no examples, the model predicts the smoothed toxic prior
    for all texts, which is 0.1 when there are no labels.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with scratch_scope():
        valid_labels = stage(
            valid_labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        )
        n_toxic, n_labelled = valid_labels.agg(
            F.count_if("toxic"), F.count("*")
        ).first()
        non_toxic, toxic = (
            valid_labels.filter(F.col("toxic") == label).orderBy("draw")
            for label in (False, True)
        )
        sampled_labels = non_toxic.limit(max_examples // 2).union(
            toxic.limit(max_examples // 2)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy(sanitise_text())
        )
        examples = stage(
            examples.agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
        )

        sizes = examples.select(
            "toxic",
            "draw",
            F.xxhash64("text").alias("key"),
            F.octet_length("text").alias("size"),
        )
        class_window = Window.partitionBy("toxic").orderBy("draw", "key")
        within_budget = (F.sum("size").over(class_window) <= max_bytes // 2) & (
            F.row_number().over(class_window) <= max_examples // 2
        )
        sample_keys = (
            sizes.filter(F.col("size") <= max_bytes // 2)
            .withColumn("fits", within_budget)
            .filter("fits")
            .select("key")
        )
        sample = (
            examples.withColumn("key", F.xxhash64("text"))
            .join(F.broadcast(sample_keys), "key")
            .toArrow()
        )
    sample = sample.sort_by([("draw", "ascending"), ("key", "ascending")])
    prior = (n_toxic + 0.1) / (n_labelled + 1)
    return fit(
        sample["text"].combine_chunks(),
        np.asarray(sample["toxic"], bool),
        prior,
        steps,
        seed,
    )


def toxicity_score_column(
    spark: SparkSession, model: WindowModel, text_col: str = "text"
) -> Column:
    """Return the maximum toxicity score (0 to 1) over a text's overlapping windows. Null or wordless texts score 0."""
    model_params = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(WindowModel(**model_params.value).scores(texts))

    return score(sanitise_text(text_col))


def score_toxicity(
    docs: DataFrame, model: WindowModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each document.

    The score depends only on the text, which is never truncated. Null and duplicate ids are preserved, other columns
    are ignored, and empty input returns an empty result.
    """
    scored = docs.select(
        "doc_id", toxicity_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: WindowModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, including null and empty texts. All columns are preserved."""
    return docs.filter(toxicity_score_column(docs.sparkSession, model) < threshold)
