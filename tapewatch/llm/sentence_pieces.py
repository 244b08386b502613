"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct words.

SentencePiece replaces each space with the word boundary marker U+2581 and prepends one to the text. If no piece in the
vocabulary has a marker after a non-marker character, no piece can span a word boundary. A text can then be encoded by
concatenating the token ids of its marker-prefixed words: each a run of markers plus the text up to the next marker.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapewatch.llm.arrays import Chunks, utf8_bytes
from tapewatch.llm.chunk_table import BLOCK_BYTES, build_chunk_table

WORD_BOUNDARY_MARKER = "▁"
ROWS_PER_BATCH = 256
ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, text string"

# Detects models that normalise characters or collapse whitespace rather than only replacing spaces with markers.
NORMALISER_PROBE = " AＡ  ﬁ\t\n é "


class _Model:
    """A broadcast SentencePiece model, loaded lazily on first use."""

    def __init__(self, model_broadcast: Broadcast):
        self._content = model_broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "_Model":
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()))

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content.value)

    def segment(self, words: list[str]) -> list[list[int]]:
        """Encode each word without its first marker, which SentencePiece adds back unless the input is empty."""
        marker_only_ids = [self.processor.piece_to_id(WORD_BOUNDARY_MARKER)]
        return [
            ids or marker_only_ids
            for ids in self.processor.encode(
                [word[1:] for word in words], num_threads=1
            )
        ]

    def with_text(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "text", pa.array(map(self._decode, batch["ids"]), pa.string())
        )

    def _decode(self, ids: pa.ListScalar) -> str | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        token_ids = ids.values.to_numpy()
        if (
            token_ids.min(initial=0) < 0
            or token_ids.max(initial=0) >= self.processor.vocab_size()
        ):
            return None
        return self.processor.decode(token_ids.tolist()) if len(token_ids) else ""


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, matching SentencePiece's ``encode`` without BOS or EOS.

    If ``decode`` is set, also add the ``text`` column of ``decode_pieces`` in the same pass.

    Null or empty text produces no tokens, and long texts are never truncated. Null and duplicate ``doc_id`` values are
    preserved, other columns are ignored, and empty input returns an empty result. Raises ``ValueError`` if the model's
    pieces can span word boundaries or the model normalises its input.
    """
    _validate_word_separability(SentencePieceProcessor(model_file=model_path))
    model = _Model.read(docs.sparkSession, model_path)

    def build_document_rows(block: pa.Table, ids: pa.ListArray) -> pa.Table:
        encoded = pa.table({"doc_id": pc.list_flatten(block["doc_ids"]), "ids": ids})
        batches = encoded.to_batches(ROWS_PER_BATCH)
        return pa.Table.from_batches(
            map(model.with_text, batches) if decode else batches
        )

    chunk_table = build_chunk_table(docs, marked_words, model.segment, block_bytes)
    return chunk_table.map_blocks(
        build_document_rows, DECODED_SCHEMA if decode else ENCODED_SCHEMA
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode token ids with SentencePiece and return ``doc_id``, ``ids`` and ``text``.

    An empty array decodes to an empty string. ``text`` is null if ``ids`` is null or has a null or out-of-range id.
    """
    model = _Model.read(encoded.sparkSession, model_path)
    df = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return df.mapInArrow(lambda batches: map(model.with_text, batches), DECODED_SCHEMA)


def marked_words(texts: pa.Array) -> Chunks:
    """Split texts before each run of markers. Markers are stored as spaces, which take one byte instead of three."""
    space_delimited = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
    data, offsets = utf8_bytes(space_delimited)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + np.concatenate([[0], np.cumsum(has_text)])

    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] > is_marker[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Chunks.of(chunks, np.searchsorted(boundaries, offsets))


def _validate_word_separability(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if WORD_BOUNDARY_MARKER not in pieces or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the model's pieces can cross white space, so its words can't be segmented one by one"
        )
    if processor.normalize(NORMALISER_PROBE) != f" {NORMALISER_PROBE}".replace(
        " ", WORD_BOUNDARY_MARKER
    ):
        raise ValueError(
            "the model normalises its input, so its words can't be segmented one by one"
        )
