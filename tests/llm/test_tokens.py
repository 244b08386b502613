"""Test SentencePiece IDs and token files against the tokenizer libraries run on full texts."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapewatch.llm import varbyte
from tapewatch.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tapewatch.llm.sentence_pieces import decode_pieces, encode_pieces, marked_words
from tapewatch.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import documents, collect_multiset, make_edge_case_documents

MODEL = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.mark.parametrize("block_bytes", [2_000, 2**24])
def test_encode_and_decode_match_sentencepiece(spark, processor, block_bytes):
    rows = make_edge_case_documents()
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    expected = Counter(
        (doc_id, tuple(ids), processor.decode(ids) if ids else "")
        for doc_id, ids in encoded
    )
    docs_df = documents(spark, rows)
    assert (
        collect_multiset(
            encode_pieces(docs_df, MODEL, decode=True, block_bytes=block_bytes)
        )
        == expected
    )
    assert (
        collect_multiset(
            decode_pieces(encode_pieces(docs_df, MODEL, block_bytes=block_bytes), MODEL)
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(" ▁\n\rab;é😀", max_size=40), min_size=1, max_size=4))
def test_pieces_do_not_cross_word_boundaries(processor, texts):
    distinct_words, codes, offsets = marked_words(pa.array(texts))
    for text, text_codes in zip(texts, np.split(codes, offsets[1:-1])):
        words = distinct_words.take(text_codes).to_pylist()
        assert "".join(words).replace(" ", "▁") == processor.normalize(text)
        per_word_pieces = [
            piece
            for word in words
            for piece in processor.encode_as_pieces(word[1:]) or ["▁"]
        ]
        assert per_word_pieces == processor.encode_as_pieces(text)


def test_only_encoded_words_are_shuffled_back_to_blocks(spark, capsys):
    encode_pieces(documents(spark, [(1, "some words")]), MODEL).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_encode_handles_empty_input_blank_text_and_invalid_utf8(spark, processor):
    assert encode_pieces(documents(spark, []), MODEL).isEmpty()
    assert collect_multiset(
        encode_pieces(documents(spark, [(1, None), (2, "")]), MODEL)
    ) == Counter([(1, ()), (2, ())])
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF') AS text")
    assert encode_pieces(invalid_utf8_df, MODEL).first().ids == processor.encode(
        "a\ufffd"
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [5, None]), (3, [32_000]), (4, [-1])],
        "doc_id long, ids array<int>",
    )
    assert collect_multiset(decode_pieces(ids_df, MODEL), "text") == {(None,): 4}


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, processor, tmp_path):
    # Deliberately move one piece's word boundary marker inside the piece.
    (tmp_path / "model").write_bytes(
        processor.serialized_model_proto().replace("▁the".encode(), "th▁e".encode(), 1)
    )
    with pytest.raises(ValueError, match="cross white space"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))


def test_varbyte_control_and_data_bytes_match_documented_layout():
    control, data = varbyte.encode(np.array([1, 256, 2**16, 2**24, 255]))
    assert control.tolist() == [0b11100100, 0] and data.tolist() == [
        1,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
        255,
    ]
    with pytest.raises(ValueError):
        varbyte.decode(control, data[:-1], 5)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trips_integers_of_every_width(values):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(values, np.int64)), len(values)
        ).tolist()
        == values
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 2**20)]
)
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, no_broadcast, tmp_path, name, end_id
):
    rows = make_edge_case_documents()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        str(output_dir),
        end_id,
        block_bytes=4_000,
    )

    stored_df = read_token_files(spark, str(output_dir))
    encoded = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    assert collect_multiset(stored_df, "doc_id", "ids") == Counter(encoded)
    sorted_rows = (
        read_token_files(spark, str(output_dir), packed=True).orderBy("start").collect()
    )
    assert [row.doc_id for row in sorted_rows] == [
        None,
        None,
        *sorted(id_ for id_, _ in rows if id_ is not None),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows[:-1]),
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in sorted_rows
    ) == Counter(encoded)

    files = [
        TokenFile.from_bytes(path.read_bytes())
        for path in sorted((output_dir / "tokens").iterdir())
    ]
    assert len(files) > 3 and [
        id_ for file in files for id_ in file.doc_ids.to_pylist()
    ] == [row.doc_id for row in sorted_rows]
    assert (
        np.diff(np.bincount(np.concatenate([file.ranks for file in files]))) <= 0
    ).all()


def test_rejects_existing_output_and_detects_corrupt_file(spark, tmp_path):
    write_args = (
        documents(spark, [(1, "some words")]),
        resolve_tokenizer_path(WORD_TOKENIZER),
        str(tmp_path),
        2,
    )
    write_token_files(*write_args)
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
    # Truncate the file to simulate corruption.
    (file,) = tmp_path.glob("tokens/*.svb")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), str(tmp_path), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
