"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def lines(text: str | None) -> list[str]:
    return [line.strip(" \t\v\f\r") for line in (text or "").split("\n") if words(line)]


def ngrams(tokens: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    nonblank_lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 5))
    repeat_starts = [
        start for start, ngram in enumerate(ngrams(tokens, 5)) if counts[ngram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(5)}
        ),
    }


def remove_repeated_ngrams(
    tokens_by_doc: dict[int, list[str]], size: int, within_document: bool
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        removed_indices = set()
        for start, ngram in enumerate(ngrams(tokens, size)):
            if ngram in seen:
                removed_indices.update(range(start, start + size))
            if within_document:
                seen.add(ngram)
        seen.update(ngrams(tokens, size))
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in removed_indices
        ]
    return deduplicated


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    tokens = lower_words(text)
    shingles = ngrams(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    labels = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in labels else [root_id]
        labels.setdefault(root_id, root_id)
        while stack:
            simhash = fingerprints[stack.pop()]
            for other_id, other_simhash in fingerprints.items():
                if (
                    other_id not in labels
                    and (simhash ^ other_simhash).bit_count() <= max_distance
                ):
                    labels[other_id] = root_id
                    stack.append(other_id)
    return labels


class TrigramModel:
    """Reference trigram model with interpolated absolute discounting.

    None is the document boundary token.
    """

    def __init__(self, texts: list[str | None], discount: float):
        self.discount = discount
        self.counts = Counter()
        self.totals = Counter()
        self.spent = Counter()
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:], token] += 1
        for (context, _), count in self.counts.items():
            self.totals[context] += count
            self.spent[context] += max(count - discount, 0)
        self.vocabulary = [token for context, token in self.counts if not context]

    @staticmethod
    def events(text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = [None, *lower_words(text), None]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str | None) -> float:
        count = self.counts[context, token]
        total = self.totals[context]
        if not context:
            return (count + 1) / (total + len(self.vocabulary) + 1)
        backoff_prob = self.probability(context[1:], token)
        if not total:
            return backoff_prob
        return (
            max(count - self.discount, 0) + (total - self.spent[context]) * backoff_prob
        ) / total

    def scores(self, text: str | None) -> dict[str, float]:
        events = self.events(text)
        return {
            "n_tokens": len(events),
            "n_known": sum(self.counts[(), token] > 0 for _, token in events),
            "train_tokens": self.totals[()],
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in events
            ),
            "score": sum(math.log10(self.probability(*event)) for event in events),
        }
