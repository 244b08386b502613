"""Test the queries and pipeline on the sample corpus, and the pipeline stages on edge-case and empty input."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tapewatch.llm import queries
from tapewatch.llm.staging import stage
from tests.llm.corpus import documents, collect_multiset, make_edge_case_documents


def table(archive_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = (
        pq.read_table(f"{archive_dir}/{name}.parquet", columns=list(columns))
        .sort_by(columns[0])
        .to_pylist()
    )
    return [tuple(row.values()) for row in rows]


def run_reference_sql(archive_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_url_verdicts(spark, sample_archive):
    assert collect_multiset(queries.url_verdicts(spark, sample_archive)) == Counter(
        run_reference_sql(sample_archive, queries.URL_VERDICTS_SQL)
    )


def test_duplicate_components(spark, sample_archive):
    expected = run_reference_sql(sample_archive, queries.DUPLICATE_COMPONENTS_SQL)
    assert collect_multiset(
        queries.duplicate_components(spark, sample_archive)
    ) == Counter(expected)


def test_sentencepiece_digests(spark, sample_archive):
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    encoded = [
        (doc_id, processor.encode(text))
        for doc_id, text in table(sample_archive, "documents", "doc_id", "text")
    ]
    expected = [
        (id_, len(ids), sha256(",".join(map(str, ids))), sha256(processor.decode(ids)))
        for id_, ids in encoded
    ]
    assert collect_multiset(
        queries.sentencepiece_digests(spark, sample_archive)
    ) == Counter(expected)


def test_token_file_digests(spark, sample_archive):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    offset = 0
    for doc_id, text in table(sample_archive, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_multiset(
        queries.token_file_digests(spark, sample_archive)
    ) == Counter(expected)


def test_document_shards(spark, sample_archive):
    assignments = (
        queries.document_shards(spark, sample_archive).toPandas().sort_values("doc_id")
    )
    texts = [
        text.encode()
        for _, text in table(sample_archive, "documents", "doc_id", "text")
    ]
    assert list(zip(assignments["size"], assignments.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.05 * shard_sizes.min()
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1


def test_page_texts(spark, sample_archive):
    expected = []
    for page_id, page in table(sample_archive, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert collect_multiset(
        queries.page_texts(spark, sample_archive), "page_id", "text", "n_chars"
    ) == Counter(expected)


def test_toxicity_scores_on_held_out_labels(spark, large_archive):
    scored = queries.toxicity_scores(spark, large_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    labels = dict(table(large_archive, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 40 * confusion_matrix[0, 1]
    )


def test_nearest_embeddings(spark, large_archive):
    ids, vectors = map(
        np.array, zip(*table(large_archive, "embeddings", "vec_id", "embedding"))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (ids[i], ids[j])
        for i in np.flatnonzero(ids % 20 == 0)
        for j in np.argsort(-scores[i])[:20]
    }
    hits = collect_multiset(
        queries.nearest_embeddings(spark, large_archive), "query_id", "vec_id"
    )
    assert hits.total() == len(ground_truth) and len(
        ground_truth & set(hits)
    ) >= 0.95 * len(ground_truth)


def test_source_mix(spark, sample_archive):
    mix = queries.source_mix(spark, sample_archive).toPandas()
    sources = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        sources.taken - sources.target
    ).abs().max() <= queries.MIX_CONFIG.block_words


def test_pipeline_applies_every_stage(spark, sample_archive):
    result = corpus_pipeline.run(spark, sample_archive).drop("ids").collect()
    copy_counts = Counter(row.doc_id for row in result)
    texts = dict(table(sample_archive, "documents", "doc_id", "text"))
    toxic_ids = {
        doc_id
        for doc_id, is_toxic in table(sample_archive, "labels", "doc_id", "toxic")
        if is_toxic
    }
    component_by_doc = {
        doc_id: component_id
        for doc_id, _, component_id in run_reference_sql(
            sample_archive, queries.DUPLICATE_COMPONENTS_SQL
        )
    }
    assert len(toxic_ids & set(copy_counts)) < 0.2 * len(toxic_ids) and len(
        copy_counts
    ) > 0.5 * len(texts)
    assert len({component_by_doc[doc_id] for doc_id in copy_counts}) == len(copy_counts)
    assert set(copy_counts.values()) == {1, 2}
    assert all(row.text == texts[row.doc_id] and row.n_tokens > 0 for row in result)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_stages_preserve_all_columns(spark, sample_archive, rows):
    docs_df = documents(spark, rows)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, apply_filter in filters:
        filtered_df = stage(apply_filter(spark, docs_df, sample_archive))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and set(collect_multiset(filtered_df)) <= set(collect_multiset(docs_df))
            and filtered_df.isEmpty() == (not rows)
        )
        docs_df = filtered_df
    assert collect_multiset(
        tokenize(spark, docs_df, sample_archive), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")
