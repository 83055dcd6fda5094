"""Unsigned LEB128 varints: seven bits per byte, least significant first, with the high bit as a continuation flag.

Encoded runs can be concatenated and decoded together.
"""

import numpy as np
import pyarrow as pa

from settlemill.llm.arrays import to_binary_array, to_bytes_and_offsets

_CACHE_CHUNK_VALUES = 1 << 15


def encode_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each run of ``values`` as one binary value. All values must be non-negative."""
    max_width = max((int(values.max(initial=0)).bit_length() + 6) // 7, 1)
    data = np.empty(len(values) * max_width, np.uint8)
    byte_offsets = np.zeros(len(offsets), np.int64)
    num_bytes = 0
    for start in range(0, len(values), _CACHE_CHUNK_VALUES):
        padded, used_indices = _encode_padded(
            values[start : start + _CACHE_CHUNK_VALUES], max_width
        )
        run_slice = slice(
            *np.searchsorted(offsets, [start, start + _CACHE_CHUNK_VALUES + 1])
        )
        byte_offsets[run_slice] = num_bytes + np.searchsorted(
            used_indices, (offsets[run_slice] - start) * max_width
        )
        data[num_bytes : num_bytes + len(used_indices)] = padded.take(used_indices)
        num_bytes += len(used_indices)
    return to_binary_array(data[:num_bytes], byte_offsets)


def decode_runs(runs: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode all runs into a single flat array."""
    data, _ = to_bytes_and_offsets(runs)
    end_indices = np.flatnonzero(data < 128)
    values = data.take(end_indices).astype(dtype)
    has_more_bytes = np.ones(len(end_indices), bool)
    # Decode all varints backwards at once, stopping each at the final byte of the previous varint.
    while True:
        data = np.roll(data, 1)
        previous_bytes = data.take(end_indices)
        has_more_bytes &= previous_bytes > 127
        if not has_more_bytes.any():
            return values
        values <<= has_more_bytes.view(np.uint8) * 7
        values |= previous_bytes & has_more_bytes.view(np.uint8) * 127


def _encode_padded(values: np.ndarray, max_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return varints padded to ``max_width`` bytes and the flat indices of the non-padding bytes."""
    padded = np.empty((len(values), max_width), np.uint8)
    is_used = np.ones((len(values), max_width), bool)
    for byte_index in range(max_width - 1):
        is_used[:, byte_index + 1] = has_more_bytes = values > 127
        padded[:, byte_index] = (
            values.astype(np.uint8) | has_more_bytes.view(np.uint8) * 128
        )
        values = values >> 7
    padded[:, -1] = values
    return padded, np.flatnonzero(is_used)
