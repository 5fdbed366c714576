"""Compressed integer sequences that can be read in place, e.g. from a memory-mapped file."""

from __future__ import annotations

import numpy as np

# Lookup table: the positions of the set bits in each byte value, least significant first.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class PackedInts:
    """Bit-packed integers of up to 56 bits each, with the bit width in a one-byte header."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.width = int(data[0])
        self._eights = np.ndarray(len(data) - 8, "<i8", data, offset=1, strides=1)

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        """Pack the lowest ``width`` bits of each value."""
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        packed = np.packbits(bits, bitorder="little")
        return cls(np.concatenate([np.uint8([width]), packed, np.zeros(8, np.uint8)]))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self._eights[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """Elias-Fano encoding of n sorted integers below u, using about 2 + log2(u / n) bits each.

    The low bits of each value are stored verbatim. The high bits h of the value at index i are
    encoded by setting bit h + i of a bit vector (Vigna, "Quasi-succinct indices", 2013).
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = PackedInts(low), high
        self._ones_before = np.cumsum(
            np.bitwise_count(np.insert(high, 0, 0)), dtype=np.int64
        )
        self._zeros_before = 8 * np.arange(len(high) + 1) - self._ones_before

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative integers."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        high = np.zeros((max_value >> width) + len(values) + 1, bool)
        high[(values >> width) + np.arange(len(values))] = True
        return cls(
            PackedInts.of(values, width).data, np.packbits(high, bitorder="little")
        )

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, self._ones_before, 0) - indices
        return high << self.low.width | self.low[indices]

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none."""
        buckets = targets >> self.low.width
        out_of_range = buckets >= self._zeros_before[-1]
        buckets = np.where(out_of_range, 0, buckets)

        # The values that share the target's high bits lie between two zeros of the bit vector.
        def find_ends(buckets: np.ndarray) -> np.ndarray:
            return self._select(buckets, self._zeros_before, 0xFF) - buckets

        start = np.where(buckets, find_ends(np.maximum(buckets - 1, 0)), 0)
        stop = find_ends(buckets)
        low_bits = targets & ((1 << self.low.width) - 1)
        active = np.flatnonzero(start < stop)
        while len(active):
            middle = (start[active] + stop[active]) >> 1
            below = self.low[middle] < low_bits[active]
            start[active[below]] = middle[below] + 1
            stop[active[~below]] = middle[~below]
            active = active[start[active] < stop[active]]
        return np.where(out_of_range, len(self), start)

    def _select(
        self, ranks: np.ndarray, prefix_counts: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Return the positions of the ones with these ranks (zeros if ``xor_mask`` is 0xFF)."""
        if len(ranks) >= len(self.high):
            # For large batches, one scan of the bits is cheaper than a binary search per rank.
            bits = np.unpackbits(self.high ^ xor_mask, bitorder="little")
            return np.flatnonzero(bits.view(bool))[ranks]
        byte_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        return (
            8 * byte_idx
            + _SET_BITS[self.high[byte_idx] ^ xor_mask, ranks - prefix_counts[byte_idx]]
        )
