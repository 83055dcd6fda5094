"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006; Yan et al., 2009).

A block stores 128 values as offsets from their minimum, bit-packed at the width needed for a chosen percentile. The
few wider values are exceptions, whose upper bits follow in a patch list. Little-endian layout, with sizes in bytes:

    4       minimum value
    1       bit width w
    1       exception count e
    1       byte width b of an exception's upper bits
    16 w    lowest w bits of all values, as one 128-bit plane per bit
    e (1+b) exceptions: index within the block, then the upper bits

Encoding is vectorized across blocks: each block is a row of a padded matrix, and a mask selects the bytes it uses.
"""

import math

import numpy as np

BLOCK_SIZE = 128
_HEAD, _PLANE = 7, BLOCK_SIZE // 8


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty ``values`` and return the bytes and block sizes. The last block is padded with the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, :1].copy()
    blocks -= minimum
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum[:, 0]
    )
    upper_bytes = (_bit_lengths(sorted_blocks[:, -1] - minimum[:, 0]) - widths + 7) // 8

    planes = np.empty((len(blocks), widths.max(), _PLANE), np.uint8)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8).ravel()
        planes[:, bit] = np.packbits(byte & 1 << bit % 8, bitorder="little").reshape(
            -1, _PLANE
        )

    upper_bits = blocks >> widths[:, None].astype(np.uint32)
    exception_indices = np.flatnonzero(upper_bits.ravel() > 0)
    exception_counts = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    entries = (
        (
            upper_bits.ravel()[exception_indices].astype("<i8") << 8
            | exception_indices % BLOCK_SIZE
        )
        .view(np.uint8)
        .reshape(-1, 8)
    )
    patches = np.zeros(
        (len(blocks), exception_counts.max(), 1 + upper_bytes.max()), np.uint8
    )
    patches[np.arange(patches.shape[1]) < exception_counts[:, None]] = entries[
        :, : patches.shape[2]
    ]

    headers = np.column_stack(
        [minimum.view(np.uint8), widths, exception_counts, upper_bytes]
    ).astype(np.uint8)
    matrix = np.hstack([headers, _flatten_rows(planes), _flatten_rows(patches)])
    return matrix[
        _used_bytes_mask(widths, exception_counts, upper_bytes)
    ], _HEAD + _PLANE * widths + exception_counts * (1 + upper_bytes)


def unpack_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks that start at ``block_offsets`` and span all of ``data``."""
    headers = data[block_offsets[:, None] + np.arange(_HEAD)]
    widths, exception_counts, upper_bytes = headers[:, 4:].astype(np.int64).T
    used_mask = _used_bytes_mask(widths, exception_counts, upper_bytes)
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = data

    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for low_bit in range(0, widths.max(), 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, widths.max()))):
            byte += byte + np.unpackbits(
                matrix[:, _HEAD + _PLANE * bit :][:, :_PLANE], bitorder="little"
            )
        blocks |= byte.reshape(blocks.shape).astype(np.uint32) << low_bit

    patches = matrix[:, _HEAD + _PLANE * widths.max() :].reshape(
        len(block_offsets), exception_counts.max(), 1 + upper_bytes.max()
    )
    rows, slots = np.nonzero(np.arange(patches.shape[1]) < exception_counts[:, None])
    entries = np.pad(patches[rows, slots], ((0, 0), (0, 8 - patches.shape[2]))).view(
        "<i8"
    )[:, 0]
    blocks[rows, entries & 255] |= (entries >> 8 << widths[rows]).astype(np.uint32)
    return (blocks + headers[:, :4].copy().view("<u4")).ravel()


def _used_bytes_mask(
    widths: np.ndarray, exception_counts: np.ndarray, upper_bytes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes each block uses in a row sized for the maximum planes, exceptions and upper bytes."""
    header_and_planes_mask = (
        np.arange(_HEAD + _PLANE * widths.max()) < (_HEAD + _PLANE * widths)[:, None]
    )
    entry_mask = np.arange(exception_counts.max()) < exception_counts[:, None]
    entry_bytes_mask = np.arange(1 + upper_bytes.max()) <= upper_bytes[:, None]
    return np.hstack(
        [
            header_and_planes_mask,
            _flatten_rows(entry_mask[:, :, None] & entry_bytes_mask[:, None, :]),
        ]
    )


def _flatten_rows(array_3d: np.ndarray) -> np.ndarray:
    return array_3d.reshape(len(array_3d), array_3d.shape[1] * array_3d.shape[2])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
