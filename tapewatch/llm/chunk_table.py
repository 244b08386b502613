"""Tokenise a corpus using a lookup table of its distinct chunks, so that each chunk is segmented only once.

A join with one row per word would shuffle several times the corpus size, so this joins blocks of documents instead:

1. Pre-tokenise each block and dictionary-encode it: store its distinct chunks and a code for each occurrence.
2. Hash-partition the distinct chunks into buckets. Each bucket segments its chunks once and returns the token ids to
   every block that requested them.
3. Cogroup the responses with their blocks, and look up the token ids by dictionary code.

A chunk is shuffled once per block regardless of its frequency, so there is no hot key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.arrays import (
    Chunks,
    group_by_bucket,
    hash_strings,
    to_int_list_array,
    list_array,
    lengths_to_offsets,
    to_ragged_array,
    spans,
    rebatch_by_text_size,
)
from tapewatch.llm.columns import sanitise_text
from tapewatch.llm.staging import bucket_count, stage_bucketed

BLOCK_BYTES = 16 * 2**20
INPUT_BYTES_PER_BUCKET = 16 * 2**20
SEGMENT_BYTES = 2**18

# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, chunk_counts binary, codes binary, buckets binary, "
    "requests array<struct<bucket int, chunks binary>>"
)

PreTokenizer = Callable[[pa.Array], Chunks]
Segmenter = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class ChunkTable:
    """A tokenised corpus: one row per ``block`` of documents, and the token ids of each block's chunks by bucket."""

    blocks: DataFrame
    answers: DataFrame

    def map_blocks(
        self, func: Callable[[pa.Table, pa.ListArray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each row of ``blocks`` and the token ids of its documents."""

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(block, _assemble_token_ids(block, responses))

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def build_chunk_table(
    docs: DataFrame,
    pre_tokenizer: PreTokenizer,
    segmenter: Segmenter,
    block_bytes: int = BLOCK_BYTES,
) -> ChunkTable:
    """Tokenise ``docs`` (``doc_id``, ``text``). Tokens must not cross the chunk boundaries set by ``pre_tokenizer``.

    Block ids increase with input row order, and row order is preserved within each block.
    """
    n_buckets = bucket_count(docs, INPUT_BYTES_PER_BUCKET)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, block_bytes):
            yield _build_block_row(
                block["doc_id"], pre_tokenizer(block["text"]), n_buckets
            )

    def encode_bucket(requests: pa.Table) -> pa.Table:
        return _encode_chunk_requests(requests, segmenter)

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text())
    blocks = texts.mapInArrow(build_blocks, BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = stage_bucketed(blocks, "block", n_buckets)
    requests = blocks.select("block", F.inline("requests"))
    responses = requests.groupBy("bucket").applyInArrow(
        encode_bucket, "block bigint, bucket int, lengths binary, ids binary"
    )
    return ChunkTable(blocks.drop("requests"), responses)


def _build_block_row(
    doc_ids: pa.Array, chunks: Chunks, n_buckets: int
) -> pa.RecordBatch:
    chunk_buckets = hash_strings(chunks.distinct) % n_buckets
    order, bucket_ids, offsets = group_by_bucket(chunk_buckets)
    by_bucket = pa.ListArray.from_arrays(
        offsets, chunks.distinct.cast(pa.binary()).take(order)
    )
    requests = [
        {"bucket": bucket, "chunks": zstandard.compress(payload)}
        for bucket, payload in zip(
            bucket_ids.tolist(), pc.binary_join(by_bucket, SEPARATOR).to_pylist()
        )
    ]
    # A first occurrence always has the next unused code, so store 0 instead: these codes compress worst.
    is_first = np.diff(np.maximum.accumulate(chunks.codes), prepend=-1) > 0
    request_type = pa.struct([("bucket", pa.int32()), ("chunks", pa.binary())])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "chunk_counts": [_compress_ints(np.diff(chunks.offsets))],
            "codes": [_compress_ints(np.where(is_first, 0, chunks.codes + 1))],
            "buckets": [_compress_ints(chunk_buckets)],
            "requests": pa.array([requests], pa.list_(request_type)),
        }
    )


def _encode_chunk_requests(requests: pa.Table, segmenter: Segmenter) -> pa.Table:
    payloads = pa.array(
        map(zstandard.decompress, requests["chunks"].to_pylist()), pa.large_binary()
    )
    requested = pc.split_pattern(payloads, SEPARATOR)
    distinct, codes, offsets = Chunks.of(
        requested.flatten().cast(pa.large_string()), requested.offsets.to_numpy()
    )
    ranges = spans(pc.binary_length(distinct).to_numpy(), SEGMENT_BYTES)
    lookup = pa.concat_arrays(
        [
            to_int_list_array(segmenter(distinct[start:stop].to_pylist()))
            for start, stop in ranges
        ]
    )
    responses = [
        to_ragged_array(lookup.take(request_codes))
        for request_codes in np.split(codes, offsets[1:-1])
    ]
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "lengths": [
                _compress_ints(np.diff(id_offsets)) for _, id_offsets in responses
            ],
            "ids": [_compress_ints(ids) for ids, _ in responses],
        }
    )


def _assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.ListArray:
    responses = responses.sort_by("bucket")
    lookup = list_array(
        _decompress_ints(responses["ids"]),
        lengths_to_offsets(_decompress_ints(responses["lengths"])),
    )
    order, _, _ = group_by_bucket(_decompress_ints(block["buckets"]))
    code_to_row = np.empty(len(order), np.int32)
    code_to_row[order] = np.arange(len(order))

    codes = _decompress_ints(block["codes"]) - 1
    codes[codes < 0] = np.arange(len(order))
    ids_by_chunk = lookup.take(code_to_row[codes])
    offsets = ids_by_chunk.offsets.take(
        lengths_to_offsets(_decompress_ints(block["chunk_counts"]))
    )
    return pa.ListArray.from_arrays(offsets, ids_by_chunk.values)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers as four byte planes, each entropy-coded separately."""
    planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(parts) + stream.flush()


def _decompress_ints(column: pa.ChunkedArray) -> np.ndarray:
    """Decompress every value in a column and concatenate the integers into one array."""
    planes = [
        np.frombuffer(zstandard.decompress(value), np.uint8).reshape(4, -1)
        for value in column.to_pylist()
    ]
    return (
        np.stack(list(np.hstack([np.empty((4, 0), np.uint8), *planes])), axis=1)
        .view("<i4")
        .ravel()
    )
