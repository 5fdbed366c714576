"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. Of all tokens ending at a given byte, only one can therefore follow the last token of the
preceding prefix, so a table of these last tokens represents the encodings of all prefixes (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import math
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick


class MergeRanks:
    """A byte-level BPE vocabulary in which each token's id is also its merge rank.

    A multi-byte token that cannot be formed by merging earlier tokens never appears in a longer
    encoding.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the byte {missing[0]}")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.can_follow = lru_cache(maxsize=1 << 17)(self._can_follow)

        self._halves: dict[int, tuple[int, int]] = {}
        reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        for rank, token in sorted(self.tokens.items()):
            for split_index in range(1, len(token)):
                pair = reachable.get(token[:split_index]), reachable.get(
                    token[split_index:]
                )
                if None not in pair and self._can_follow(*pair, until=rank):
                    reachable[token], self._halves[rank] = rank, pair
                    break

        self._automaton = ahocorasick.Automaton()
        for token, rank in reachable.items():
            self._automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self._automaton.make_automaton()

    def occurrences(
        self, data: bytes, start: int
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        """Yield ``(end, (id, length))`` per token match in ``data[start:]``, by inclusive end."""
        return self._automaton.iter(data[start:].decode("latin-1"))

    def _can_follow(self, left: int, right: int, until: float = math.inf) -> bool:
        """Undo boundary merges, latest first, checking that no cross-boundary merge has priority."""
        while self.ranks.get(self.tokens[left] + self.tokens[right], math.inf) >= until:
            if left in self._halves and (right not in self._halves or left > right):
                until, left = left, self._halves[left][1]
            elif right in self._halves:
                # Merges of equal rank are applied left to right.
                until, right = right + 1, self._halves[right][0]
            else:
                return True
        return False


class PrefixTable:
    """A byte buffer that tracks the last token of each prefix's encoding."""

    def __init__(self, vocabulary: MergeRanks, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = bytearray()
        self._last: list[int] = []
        self.append(data)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or the whole buffer by default."""
        tokens = self._vocabulary.tokens
        last_ids = self._last
        ids = []
        end = len(last_ids) if length is None else length
        while end:
            ids.append(last_ids[end - 1])
            end -= len(tokens[ids[-1]])
        return ids[::-1]

    def append(self, data: bytes) -> None:
        """Append bytes. Existing entries are unchanged, so the cost scales with the new bytes."""
        last_ids = self._last
        can_follow = self._vocabulary.can_follow
        start = max(len(last_ids) - self._vocabulary.longest + 1, 0)
        self._data += data
        expected_end = len(last_ids) - start
        for end, (token_id, length) in self._vocabulary.occurrences(self._data, start):
            if end == expected_end and (
                length > len(last_ids) or can_follow(last_ids[-length], token_id)
            ):
                last_ids.append(token_id)
                expected_end += 1

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace bytes ``start:stop`` with ``data`` and return the number of bytes re-encoded.

        Each entry depends only on a preceding window of bytes and entries, bounded by the maximum
        token length. Once a full window matches the old table, the remaining entries are reused.
        """
        old_data = self._data[stop:]
        old_last_ids = self._last[stop:]
        del self._data[start:], self._last[start:]
        self.append(data)
        window_size, offset = self._vocabulary.longest, 0
        while offset < len(old_data):
            self.append(old_data[offset : offset + window_size])
            offset += window_size
            if self._last[-window_size:] == old_last_ids[offset - window_size : offset]:
                break
        self._data += old_data[offset:]
        self._last += old_last_ids[offset:]
        return len(data) + min(offset, len(old_data))
