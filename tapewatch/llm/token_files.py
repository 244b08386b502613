"""Read and write a tokenised corpus as compact binary files ordered by ``doc_id``.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one data byte. The output directory
contains ``ranks``, a Parquet table of ``rank``, ``token_id`` and ``occurrences``, and ``tokens/<start>.svb``. Documents
never span files. Each file has the following little-endian layout:

====================  =========================================================================================
header                ``TOKSVB01``, then as 64-bit integers: global token offset, document count, token count
per document          ``doc_id`` (64 bits), token count (32 bits), ``doc_id`` null flag (8 bits)
control, data bytes   ``varbyte``-encoded ranks
checksum              CRC-32 of all preceding bytes (32 bits)
====================  =========================================================================================
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapewatch.llm.arrays import (
    Chunks,
    binary_rows,
    list_array,
    lengths_to_offsets,
    to_ragged_array,
    split_words,
)
from tapewatch.llm.chunk_table import (
    BLOCK_BYTES,
    ChunkTable,
    PreTokenizer,
    build_chunk_table,
)
from tapewatch.llm.columns import sanitise_text
from tapewatch.llm.staging import stage
from tapewatch.llm.varbyte import control_size, decode, encode
from tapewatch.scaling.running import with_offsets
from tapewatch.sinks import filesystem
from tapewatch.sinks.scratch import scratch_scope

MAGIC = b"TOKSVB01"
CHECKSUM_BYTES = 4
HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("start", "<i8"), ("n_documents", "<i8"), ("n_tokens", "<i8")]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "?")])

# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same ids.
WHITESPACE_PROBE = " It's  two\twords,\n\nand 42 more. \r\n'll x "


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(CHECKSUM_BYTES, "little")


class TokenFile(NamedTuple):
    """In-memory representation of a token file."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        documents = np.zeros(len(self.doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"] = np.asarray(self.doc_ids.fill_null(0))
        documents["n_tokens"] = self.lengths
        documents["id_is_null"] = np.asarray(self.doc_ids.is_null())
        header = np.array(
            (MAGIC, self.start, len(documents), len(self.ranks)), HEADER_DTYPE
        )
        body = b"".join([header.tobytes(), documents.tobytes(), *encode(self.ranks)])
        return body + _checksum(body)

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Deserialise a token file. Raises ``ValueError`` if it is truncated or corrupt."""
        body = memoryview(content)[:-CHECKSUM_BYTES]
        if not content.startswith(MAGIC) or not content.endswith(_checksum(body)):
            raise ValueError("not a token file, or a damaged one")
        _, start, n_documents, n_tokens = np.frombuffer(body, HEADER_DTYPE, 1).item()
        documents = np.frombuffer(
            body, DOCUMENT_DTYPE, n_documents, HEADER_DTYPE.itemsize
        )
        encoded = np.frombuffer(
            body, np.uint8, offset=HEADER_DTYPE.itemsize + documents.nbytes
        )
        doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        return cls(
            start,
            doc_ids,
            documents["n_tokens"],
            decode(*np.split(encoded, [control_size(n_tokens)]), n_tokens),
        )


class _LazyTokenizer:
    """A broadcast tokenizer definition, loaded lazily on first use."""

    def __init__(self, definition: Broadcast):
        self._definition = definition

    @cached_property
    def _loaded(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition.value)

    def segment(self, chunks: list[str]) -> list[list[int]]:
        return [
            self._loaded.encode(chunk, add_special_tokens=False).ids for chunk in chunks
        ]


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Encode each ``text`` with a ``tokenizers`` file, append ``end_id``, and write the ids to an empty ``output_dir``.

    Each file covers about ``block_bytes`` of text. Executors write through PyArrow, which must have access to the
    directory. Files are renamed to their final path only once complete, and task retries are idempotent.

    Null or empty text produces only ``end_id``, and long texts are never truncated. Every row is written: null
    ``doc_id`` values sort first, and duplicates are ordered by text hash. Other columns are ignored. Empty input
    produces a directory with no token files.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    if filesystem.list_folder(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    segment = _LazyTokenizer(spark.sparkContext.broadcast(tokenizer.to_str())).segment

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", sanitise_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_scope():
        chunk_table = build_chunk_table(
            sorted_docs, _select_pre_tokenizer(tokenizer), segment, block_bytes
        )
        chunk_table = ChunkTable(chunk_table.blocks, stage(chunk_table.answers))
        block_counts = stage(_count_tokens_per_block(chunk_table, end_id))
        token_counts = block_counts.mapInArrow(
            _merge_token_counts, "token_id int, occurrences bigint"
        )
        # Safe to collect: at most one row per token id in the vocabulary.
        token_counts = (
            token_counts.groupBy("token_id")
            .agg(F.sum("occurrences").alias("occurrences"))
            .toArrow()
        )
        token_counts = token_counts.sort_by(
            [("occurrences", "descending"), ("token_id", "ascending")]
        )

        block_offsets = with_offsets(
            block_counts.select("block", "n_tokens"), [], ["block"], "n_tokens"
        )
        table_with_offsets = ChunkTable(
            chunk_table.blocks.join(block_offsets, "block"), chunk_table.answers
        )
        filesystem.make_folder(spark, f"{output_dir}/tokens")
        _write_blocks(
            table_with_offsets,
            filesystem.get_qualified_uri(spark, f"{output_dir}/tokens"),
            token_counts["token_id"].to_numpy(),
            end_id,
        )
    ranks = token_counts.add_column(
        0, "rank", pa.array(np.arange(len(token_counts), dtype=np.int32))
    )
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{output_dir}/ranks")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, including the end id.

    ``ids`` is an array or, if ``packed`` is set, a binary of little-endian unsigned 32-bit integers for data loaders.
    The ranks table is written last, so the output of an incomplete write cannot be read.
    """
    ranks = spark.read.parquet(f"{input_dir}/ranks").toArrow().sort_by("rank")
    rank_to_id = spark.sparkContext.broadcast(
        ranks["token_id"].to_numpy().astype("<i4")
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                token_file = TokenFile.from_bytes(content.as_py())
                offsets = lengths_to_offsets(token_file.lengths)
                ids = (binary_rows if packed else list_array)(
                    rank_to_id.value[token_file.ranks], offsets
                )
                starts = token_file.start + offsets[:-1]
                lengths = np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids,
                        "start": starts,
                        "n_tokens": lengths,
                        "ids": ids,
                    }
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.svb")
        .load(f"{input_dir}/tokens")
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return files.select("content").mapInArrow(decode_files, schema)


def _select_pre_tokenizer(tokenizer: Tokenizer) -> PreTokenizer:
    """Return a whitespace pre-tokenizer if the tokenizer supports it, otherwise one that leaves texts unsplit."""

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    per_word_ids = [
        token for word in WHITESPACE_PROBE.split() for token in encode_text(word)
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if per_word_ids == encode_text(WHITESPACE_PROBE) and all(
        token.split() == [token] for token in added_tokens
    ):
        return split_words
    return lambda texts: Chunks.of(texts, np.arange(len(texts) + 1))


def _append_end_ids(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = to_ragged_array(ids)
    return np.insert(values, offsets[1:], end_id), np.diff(offsets) + 1


def _count_tokens_per_block(chunk_table: ChunkTable, end_id: int) -> DataFrame:
    def count_tokens(block: pa.Table, ids: pa.ListArray) -> pa.Table:
        values, _ = _append_end_ids(ids, end_id)
        token_ids, occurrences = pc.value_counts(values).flatten()
        token_counts = {
            "token_id": [token_ids.to_numpy()],
            "occurrences": [occurrences.to_numpy()],
        }
        return pa.table(
            {"block": block["block"], "n_tokens": [len(values)], **token_counts}
        )

    return chunk_table.map_blocks(
        count_tokens,
        "block bigint, n_tokens bigint, token_id array<int>, occurrences array<bigint>",
    )


def _merge_token_counts(tallies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within each Arrow batch to avoid exploding to one row per block and token id."""
    columns = ["token_id", "occurrences"]
    for batch in tallies:
        totals = pa.table({name: batch[name].flatten() for name in columns}).group_by(
            "token_id", use_threads=False
        )
        totals = totals.aggregate([("occurrences", "sum")]).select(
            ["token_id", "occurrences_sum"]
        )
        yield from totals.rename_columns(columns).to_batches()


def _write_blocks(
    chunk_table: ChunkTable, uri: str, rank_to_id: np.ndarray, end_id: int
) -> None:
    rank_to_id_broadcast = chunk_table.blocks.sparkSession.sparkContext.broadcast(
        rank_to_id
    )

    def write_block(block: pa.Table, ids: pa.ListArray) -> pa.Table:
        values, lengths = _append_end_ids(ids, end_id)
        ranks = pc.index_in(values, pa.array(rank_to_id_broadcast.value)).to_numpy()
        token_file = TokenFile(
            block["offset"][0].as_py(), block["doc_ids"][0].values, lengths, ranks
        )
        fs, output_dir = FileSystem.from_uri(uri)
        temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(token_file.to_bytes())
        fs.move(temp_path, f"{output_dir}/{token_file.start:019d}.svb")
        return block.select(["block"])

    chunk_table.map_blocks(write_block, "block bigint").write.format("noop").mode(
        "append"
    ).save()
