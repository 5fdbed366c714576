"""A caching wrapper around a Hugging Face tokenizer that encodes each distinct word only once."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from driftwatch.llm.piece_cache import PieceCache

# Latin letters that Unicode normalisation never merges with a neighbour, and word-final punctuation.
_LETTERS = "".join(
    c for c in map(chr, [*range(0x7B), *range(0xC0, 0x100)]) if c.isalpha()
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")
_PROBE_TEXT = " One  word,\tit's\nand\r\n12\v(more)\fhere "


class CachedTokenizer:
    """Tokenizer serialised as its JSON definition; each worker builds its own instance and cache.

    Token ids match the library's ``encode`` without special tokens. Each fast path is first checked
    against probe inputs, and is disabled if it would change this tokenizer's output.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        texts = texts.cast(pa.string())
        if self._ignores_white_space:
            return self._cache.encode(pc.ascii_split_whitespace(texts))
        return self._cache.encode(
            pa.ListArray.from_arrays(range(len(texts) + 1), texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        """Whether whitespace is only a delimiter, so that a word's ids do not depend on context."""
        text_ids, *ids_per_word = self._encode_fully(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        return text_ids == [
            token_id for word_ids in ids_per_word for token_id in word_ids
        ]

    @cached_property
    def _cache(self) -> PieceCache:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            *added_tokens,
            *_LETTERS,
            *(_LETTERS[i::5] + punct for i, punct in enumerate(_PUNCTUATION)),
        ]
        use_fast_path = self._encode_plainly(probes) == self._encode_fully(probes)
        return PieceCache(self._encode_plainly if use_fast_path else self._encode_fully)

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each letter to its normalised, pre-tokenised form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = map(normalizer.normalize_str, _LETTERS) if normalizer else _LETTERS
        if pre_tokenizer:
            letters = (
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(c))
                for c in letters
            )
        return dict(zip(map(ord, _LETTERS), letters))

    def _encode_plainly(self, words: list[str]) -> list[list[int]]:
        """Pass plain words directly to the model, since preprocessing dominates the runtime."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_texts = [
            "",
            *_PUNCTUATION,
            *(word for word, match in zip(words, matches) if not match),
        ]
        fallback_ids = dict(zip(fallback_texts, self._encode_fully(fallback_texts)))
        return [
            (
                [token.id for token in tokenize(match[1].translate(char_map))]
                + fallback_ids[match[2]]
                if match
                else fallback_ids[word]
            )
            for word, match in zip(words, matches)
        ]

    def _encode_fully(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
