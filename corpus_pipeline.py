"""Convert raw documents to training token ids: toxicity filtering, near-deduplication, source mixing and tokenisation.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is checkpointed as
Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor reruns only its in-flight tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.mixing import mix_documents
from tapewatch.llm.near_duplicates import drop_near_duplicates
from tapewatch.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    MIX_CONFIG,
    read_corpus_table,
    resolve_tokenizer_path,
    fit_toxicity_model,
)
from tapewatch.llm.sentence_pieces import encode_pieces
from tapewatch.llm.staging import stage
from tapewatch.llm.toxicity import drop_toxic
from tapewatch.sinks.scratch import create_scratch_folder, scratch_scope


def detoxify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity classifier trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the configured source mix, emitting each row up to twice. Texts without words are dropped."""
    return mix_documents(docs, MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens``, ``ids`` and the decoded ``text``. A null text has no ids."""
    tokenised_df = encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), decode=True
    )
    return tokenised_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text"
    )


STAGES = [
    ("toxicity", detoxify),
    ("jaccard_join", deduplicate),
    ("mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. All but the last preserve every column; empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        checkpoint_dir = create_scratch_folder(spark)
        with scratch_scope():
            docs = stage(transform(spark, docs, sf_dir), checkpoint_dir)
    return docs
