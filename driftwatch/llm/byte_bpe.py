"""Encode and decode a corpus with a byte-level BPE vocabulary."""

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from driftwatch.llm.arrays import from_binaries, to_binaries, to_lists
from driftwatch.llm.documents import unwrap_row, wrap_row
from driftwatch.llm.piece_cache import BYTES_PER_CALL, TOKEN_DTYPE, PieceCache
from driftwatch.llm.prefix_table import MergeRanks, PrefixTable
from driftwatch.llm.tasks import Columns, slice_by_size, with_computed

# The GPT-2 pre-tokenisation pattern. BPE merges only apply within a matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenise each text, adding ``ids`` (packed little-endian uint32) and ``n_tokens``.

    Each match of ``pattern`` is encoded independently in linear time with a `PrefixTable`, and then
    cached. There are no special tokens. Setting ``decode`` also adds the output of
    `decode_documents`, without needing a second Python worker in every task.

    Each row's encoding depends only on its full text, regardless of its id or any duplicates.
    A null or empty text has no token ids. Existing columns with the output names are overwritten,
    all others pass through, and empty input gives empty output.
    """
    codec = docs.sparkSession.sparkContext.broadcast(_Codec(dict(ranks), pattern))

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        columns = {"ids": to_binaries(ids, offsets), "n_tokens": np.diff(offsets)}
        if decode:
            columns["decoded"] = codec.value.decode(columns["ids"])
        return columns

    schema = "ids binary, n_tokens long" + (", decoded binary" if decode else "")
    return unwrap_row(
        with_computed(
            wrap_row(docs), encode_batch, ["row.text"], schema, BYTES_PER_CALL
        )
    )


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the ``ids`` from `encode_documents` into a new ``decoded`` column.

    The output is binary because a token may end in the middle of a character. It is null if the
    ids are null, truncated mid-integer, or include an out-of-vocabulary id.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(
        _Codec(dict(ranks), SPLIT_PATTERN)
    )

    def decode_batch(packed_ids: pa.Array) -> Columns:
        return {"decoded": codec.value.decode(packed_ids)}

    return unwrap_row(
        with_computed(wrap_row(encoded_df), decode_batch, ["row.ids"], "decoded binary")
    )


class _Codec:
    """BPE codec that is broadcast without its lookup tables and cache; each worker builds its own."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.fill_null("")
        pieces = [
            pa.array(
                map(self._pattern.findall, texts[batch_slice].to_pylist()),
                pa.list_(pa.string()),
            )
            for batch_slice in slice_by_size(texts)
        ]
        return self._cache.encode(pa.concat_arrays(pieces))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        is_aligned = pc.equal(
            pc.bit_wise_and(pc.binary_length(packed_ids), TOKEN_DTYPE.itemsize - 1), 0
        )
        ids, offsets = from_binaries(
            pc.if_else(is_aligned, packed_ids, b""), TOKEN_DTYPE
        )
        tokens = to_lists(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1)), offsets
        )
        return pc.if_else(is_aligned, pc.binary_join(tokens, b""), None)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id, with a trailing null for out-of-range ids."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )

    @cached_property
    def _cache(self) -> PieceCache:
        vocabulary = MergeRanks(self._ranks)

        def encode_piece(piece: bytes) -> list[int]:
            token_id = self._ranks.get(piece)
            return (
                PrefixTable(vocabulary, piece).ids() if token_id is None else [token_id]
            )

        return PieceCache(
            lambda pieces: [encode_piece(piece.encode()) for piece in pieces]
        )
