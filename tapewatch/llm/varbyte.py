"""Byte-aligned variable-length integers with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each unsigned 32-bit integer takes one to four little-endian data bytes. A control byte stores length - 1 for four
integers, two bits each, starting at the least significant bits. Decoding has no data-dependent branches.
"""

import numpy as np

SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables by control byte: the lengths of its four integers, and the masks that extract them from four-byte loads.
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> SHIFTS & 3) + 1
MASKS = (256 ** LENGTHS.astype(np.int64) - 1).astype(np.uint32)

# Lookup table by control byte: which of the sixteen bytes of its four integers are stored.
STORED_BYTE_MASKS = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)

# Decode in batches small enough for the working arrays to stay in the CPU cache.
BATCH_SIZE = 2**16


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = (
        (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    is_stored = STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * len(values)]
    return control, padded.view(np.uint8)[: 4 * len(values)].compress(is_stored)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of ``encode``. Raise ``ValueError`` if the streams are inconsistent."""
    lengths = LENGTHS.take(control, axis=0).ravel()[:count]
    if len(control) != control_size(count) or lengths.sum(dtype=np.int64) != len(data):
        raise ValueError("the control bytes don't describe the data bytes")
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_view = np.ndarray(len(data), "<u4", padded, strides=1)
    values = MASKS.take(control, axis=0).ravel()[:count]
    offset = 0
    for start in range(0, count, BATCH_SIZE):
        batch_lengths = lengths[start : start + BATCH_SIZE]
        ends = offset + np.cumsum(batch_lengths, dtype=np.int64)
        values[start : start + BATCH_SIZE] &= uint32_view[ends - batch_lengths]
        offset = ends[-1]
    return values
