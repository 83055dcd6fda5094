"""Elias-Fano encoding of sorted integers, searchable without decoding (Vigna, "Quasi-Succinct Indices", 2013).

For n values below u, the lowest log2(u / n) bits of each value are bit-packed. The remaining high bits identify its
bucket. Buckets are unary-encoded as a 0 followed by a 1 for each value in the bucket. This takes fewer than
log2(u / n) + 3 bits per value. A rank index counting the set bits before each 64-bit word adds one or two more.
"""

from collections.abc import Mapping

import numpy as np

from settlemill.llm.arrays import sizes_to_offsets

# Select lookup table: entry 8 * byte + k is the position of that byte's k-th set bit.
_SET_BITS = (
    np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable")
    .astype(np.uint8)
    .ravel()
)
_ONE_PER_BYTE = np.uint64(0x0101010101010101)


def encode_sorted(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode a non-empty ascending sequence of integers in [0, 2 ** 56) as arrays with keys prefixed by ``name``."""
    values = values.astype("<i8")
    width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    set_bit_positions = (values >> width) + np.arange(1, len(values) + 1)
    high_bits = np.zeros((set_bit_positions[-1] + 2) // 64 * 64 + 64, bool)
    high_bits[set_bit_positions] = True
    high_words = np.packbits(high_bits, bitorder="little").view("<u8")
    return {
        f"{name}.shape": np.array([width, values[-1]]),
        f"{name}.low": np.pad(_pack_low_bits(values, width), (0, 16)),
        f"{name}.high": high_words,
        f"{name}.ones": sizes_to_offsets(np.bitwise_count(high_words)).astype(
            np.uint32
        ),
    }


class EliasFano:
    """A view over the arrays returned by ``encode_sorted``. All lookups are vectorized."""

    def __init__(self, name: str, arrays: Mapping[str, np.ndarray]):
        self._width, self._largest = arrays[f"{name}.shape"].tolist()
        low_bytes = arrays[f"{name}.low"]
        self._word_from_byte = np.ndarray(
            len(low_bytes) - 7, "<i8", low_bytes, strides=(1,)
        )
        self._high = arrays[f"{name}.high"]
        self._ones_before = arrays[f"{name}.ones"].astype(np.int64)
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def unpacked(self) -> "Unpacked":
        """Decode the entire sequence in one pass. This is much cheaper per value than a search."""
        values = np.flatnonzero(
            np.unpackbits(self._high.view(np.uint8), bitorder="little").view(bool)
        )
        values -= np.arange(1, len(values) + 1)
        if self._width:
            values <<= self._width
            # The low bits of every eighth value start at the same bit offset within a byte.
            for lane in range(8):
                byte_offset, shift = divmod(lane * self._width, 8)
                lane_values = values[lane::8]
                lane_values |= (
                    self._word_from_byte[byte_offset :: self._width][: len(lane_values)]
                    >> shift
                    & (1 << self._width) - 1
                )
        return Unpacked(values)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word_idx = np.searchsorted(self._ones_before, indices, "right") - 1
        buckets = (
            64 * word_idx
            + _select_set_bit(
                self._high[word_idx], indices - self._ones_before[word_idx]
            )
            - indices
            - 1
        )
        return buckets << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._largest + 1)
        buckets = targets >> self._width
        target_low_bits = targets & (1 << self._width) - 1
        indices = self._bucket_start(buckets)
        bucket_ends = self._bucket_start(buckets + 1)
        active = np.flatnonzero(indices < bucket_ends)
        start, stop = indices[active], bucket_ends[active]
        while len(active):
            middle = (start + stop) >> 1
            is_below = self._low(middle) < target_low_bits[active]
            start = np.where(is_below, middle + 1, start)
            stop = np.where(is_below, stop, middle)
            indices[active] = start
            remaining = np.flatnonzero(start < stop)
            active = active[remaining]
            start = start[remaining]
            stop = stop[remaining]
        return indices, (indices < bucket_ends) & (
            self._low(indices) == target_low_bits
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._word_from_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._zeros_before, buckets, "right") - 1
        return (
            64 * word_idx
            + _select_set_bit(
                ~self._high[word_idx], buckets - self._zeros_before[word_idx]
            )
            - buckets
        )


class Unpacked:
    """A decoded sequence with the same lookup interface as ``EliasFano``."""

    def __init__(self, values: np.ndarray):
        self._values = values

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return self._values.take(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Equivalent to ``EliasFano.successor``. Fastest when the targets span a narrow range."""
        start, stop = (
            np.searchsorted(self._values, [targets.min(), targets.max()])
            if len(targets)
            else (0, 0)
        )
        indices = start + np.searchsorted(self._values[start:stop], targets)
        return indices, self._values.take(indices, mode="clip") == targets


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the lowest ``width`` bits of each value. Each block of eight values occupies ``width`` bytes."""
    blocks = (
        np.pad(values & (1 << width) - 1, (0, -len(values) % 8))
        .view("<u8")
        .reshape(-1, 8)
    )
    words = np.zeros((width // 8 + 1, len(blocks)), "<u8")
    for lane in range(8):
        word_idx, shift = divmod(lane * width, 64)
        words[word_idx] |= blocks[:, lane] << shift
        if shift + width > 64:
            words[word_idx + 1] |= blocks[:, lane] >> 64 - shift
    return (
        words.T.copy()
        .view(np.uint8)[:, :width]
        .ravel()[: (len(values) * width + 7) // 8]
    )


def _select_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word.

    Uses broadword select: one multiplication computes prefix sums of the per-byte popcounts, and one subtraction
    compares all eight sums with the rank.
    """
    ranks = ranks.view(np.uint64)
    msb_mask = _ONE_PER_BYTE << np.uint64(7)
    prefix_sums = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _ONE_PER_BYTE
    shift = 8 * np.bitwise_count(
        (ranks * _ONE_PER_BYTE | msb_mask) - prefix_sums & msb_mask
    )
    rank_in_byte = ranks - (prefix_sums << np.uint64(8) >> shift & 255)
    return shift + _SET_BITS[(8 * (words >> shift & 255) + rank_in_byte).view(np.int64)]
