"""NumPy and Arrow helpers for executor-side code. A ragged array is represented as flat values plus row offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    ``distinct`` is ordered by first occurrence.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunks: pa.Array, offsets: np.ndarray) -> "Chunks":
        encoded = pc.dictionary_encode(chunks)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> Chunks:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return Chunks.of(
        tokens.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings as a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows in ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort by bucket, the distinct buckets, and their offsets in the sorted order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return order, buckets[order[offsets[:-1]]].astype(np.int32), offsets


def spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges of similar total size. Only a range's last row can take it over ``limit``."""
    offsets = lengths_to_offsets(sizes)
    n_spans = max(1, -(-int(offsets[-1]) // limit))
    return pairwise(run_offsets(offsets[:-1] * n_spans // (offsets[-1] + 1)).tolist())


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of text each to bound task memory. Individual texts are never split."""
    for batch in batches:
        for start, stop in spans(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_int_list_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of 32-bit integers to an Arrow list array."""
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return list_array(
        np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
    )


def to_ragged_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list array."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row, so Spark transfers it without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_rows(
    rows: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``binary_rows`` into its original values and offsets."""
    values = np.frombuffer(b"".join(rows.to_pylist()), dtype)
    return (
        values,
        lengths_to_offsets(np.asarray(pc.binary_length(rows))) // values.itemsize,
    )
