"""Cache token ids to avoid tokenising the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftwatch.llm.arrays import from_binaries, hash_ranges, lengths_to_offsets

# Store token ids as little-endian uint32, the format that training data loaders memory-map.
TOKEN_DTYPE = np.dtype("<u4")
# Small enough to limit intermediate arrays, large enough to amortise copying the cache.
BYTES_PER_CALL = 3 << 20

_IDS_TYPE = pa.list_(pa.uint32())
_PIECES_PER_CALL = 2048
# Arrow's default allocator would retain the memory of every array discarded as the cache grows.
_MEMORY_POOL = pa.system_memory_pool()


class PieceCache:
    """An array-backed cache from text pieces to token ids, limited to about ``max_bytes``.

    When the cache is full, the newest half is evicted, since frequent pieces tend to appear early.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], max_bytes: int = 64 << 20
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _IDS_TYPE)
        # Sorted piece hashes and the corresponding indices into `_pieces`.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenised texts, returning flattened token ids and per-text offsets."""
        dict_encoded = pc.dictionary_encode(texts.flatten())
        cache_indices = self._find_or_add(dict_encoded.dictionary)
        ids_per_piece = self._ids.take(cache_indices).take(dict_encoded.indices)
        while sum(array.nbytes for array in self._parts()) > self._max_bytes and len(
            self._pieces
        ):
            self._keep_first(len(self._pieces) // 2)

        piece_offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
        ids = ids_per_piece.values.to_numpy().astype(TOKEN_DTYPE, copy=False)
        return ids, ids_per_piece.offsets.to_numpy()[piece_offsets]

    def _find_or_add(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = from_binaries(pieces, np.uint8)
        hashes = hash_ranges(np.pad(data, (0, 8)), offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(pieces), np.int32)
        is_miss = np.ones(len(pieces), bool)
        if len(self._pieces):
            cache_indices[order] = self._places.take(slots, mode="clip")
            is_miss = pc.not_equal(self._pieces.take(cache_indices), pieces).to_numpy(
                False
            )[order]

        miss_indices = order[is_miss]
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        encoded_batches = [
            pa.array(self._encode(pieces.take(batch_indices).to_pylist()), _IDS_TYPE)
            for batch_indices in np.array_split(
                miss_indices, len(miss_indices) // _PIECES_PER_CALL + 1
            )
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded_batches], _MEMORY_POOL)
        self._pieces = pa.concat_arrays(
            [self._pieces, pieces.take(miss_indices)], _MEMORY_POOL
        )
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_indices])
        self._places = np.insert(
            self._places, slots[is_miss], cache_indices[miss_indices]
        )
        return cache_indices

    def _keep_first(self, count: int) -> None:
        keep_mask = self._places < count
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]
        self._pieces, self._ids = self._pieces[:count], self._ids[:count]

    def _parts(self) -> tuple:
        return self._pieces, self._ids, self._hashes, self._places
