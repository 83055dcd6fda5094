"""Small conversions between Arrow and numpy for code that runs inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Each row as a batch of its own."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for values in columns:
        differs[1:] |= values[1:] != values[:-1]
    return differs


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """The places of rows of whole numbers from 0, in sorted order. Equal rows keep their order.

    Numpy sorts numbers several times faster than it finds their order. So a row's place is put into the low bits of a
    number, and as many of the row's bits as fit above it; longer rows are sorted in several steps, from their end.
    """
    place_bits = len(columns[0]).bit_length()
    places = np.arange(len(columns[0]), dtype=np.uint64)
    order = None
    for keys in _iter_radix_keys(columns, place_bits):
        keys = keys if order is None else keys.take(order)
        keys |= places
        keys.sort()
        keys &= (1 << place_bits) - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    state = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for values in columns:
        np.add(state, values, out=state, dtype=np.uint64, casting="unsafe")
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(29)
    return state


def _iter_radix_keys(
    columns: Sequence[np.ndarray], free_bits: int
) -> Iterator[np.ndarray]:
    """The bits of each row from its end, in 64-bit numbers whose lowest ``free_bits`` are 0."""
    packed = np.zeros(len(columns[0]), np.uint64)
    used = free_bits
    for values in reversed(columns):
        width = int(values.max(initial=0)).bit_length()
        while width:
            if used == 64:
                yield packed
                packed, used = np.zeros_like(packed), free_bits
            packed |= np.left_shift(values, used, dtype=np.uint64, casting="unsafe")
            taken = min(width, 64 - used)
            used, width = used + taken, width - taken
            values = values >> taken if width else values
    yield packed
