"""Queries that run each operator on a full corpus table with production parameters.

A corpus directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``. When an
operator's output is as large as the corpus, its query returns sizes and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.columns import sanitise_text
from tapewatch.llm.main_text import extract_main_text
from tapewatch.llm.mixing import MixConfig, plan_mix, cyclic_weights
from tapewatch.llm.near_duplicates import jaccard_components
from tapewatch.llm.neighbours import build_index, search
from tapewatch.llm.sentence_pieces import encode_pieces
from tapewatch.llm.sharding import assign_shards, build_star_edges
from tapewatch.llm.staging import stage
from tapewatch.llm.token_files import read_token_files, write_token_files
from tapewatch.llm.toxicity import score_toxicity, train_toxicity
from tapewatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tapewatch.llm.window_model import WindowModel
from tapewatch.sinks.scratch import create_scratch_folder

SHARDS = 16
NEIGHBOURS, QUERY_SPACING = 20, 20
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
MIX_CONFIG = MixConfig(
    cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2, shards=SHARDS
)

# Crawl policy rules as (verdict, host, path).
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC, length(r.host) DESC) = 1
"""

DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle FROM placed
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
           GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    decoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model_path, decode=True
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating exact duplicates."""
    text_bytes = sanitise_text().cast("binary")
    size = (F.length(text_bytes) + 1).cast("long").alias("size")
    digest = F.unhex(F.md5(text_bytes)).alias("digest")
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = stage(
        docs.select("doc_id", size, F.crc32(text_bytes).alias("text_crc32"), digest)
    )
    assignments = assign_shards(
        doc_stats.drop("digest"), build_star_edges(doc_stats, "digest"), SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are used only for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> WindowModel:
    """Train the toxicity model on the labelled documents outside the holdout split."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length and the container it was extracted from."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use graph search to find 20 approximate nearest neighbours, by inner product, for every 20th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0),
        NEIGHBOURS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights 5:2:1, a 150% budget and at most two epochs."""
    mix = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied URL rule and verdict. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and CRC-32 of its token ids."""
    output_dir = destination or create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path,
        output_dir,
        END_ID,
    )
    encoded = read_token_files(spark, output_dir, packed=True)
    return encoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component (minimum id) at Jaccard >= 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))
