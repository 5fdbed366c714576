"""Substring deduplication: remove passages that already appear in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.documents import text_key
from driftwatch.llm.repeats import RepeatRule, remove_repeats, find_repeats
from driftwatch.llm.spans import Spans


def find_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Find maximal passages of at least ``min_words`` that appear in a document with a smaller id.

    Documents are joined on winnowed anchors of ``anchor_words`` words, and matches are extended in
    both directions (see `driftwatch.llm.repeats`). Matching is case-sensitive and ignores
    whitespace differences between words.

    Returns ``doc_id``, the passage's zero-based ``start`` and ``length`` in words, and the
    ``source_id`` and ``source_start`` of its first occurrence.
    """
    return _find_word_repeats(docs, min_words, anchor_words).select(
        "doc_id", F.inline("repeats")
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove `find_repeated_passages` matches from ``text``, keeping only the first occurrence.

    Adds ``n_words`` (the original word count) and ``n_removed``, replacing any columns with those
    names. Other columns pass through. Every row is returned, and empty input returns no rows.

    Null and empty texts are unchanged, and long texts are searched in full. A duplicate of an
    earlier text becomes empty. Rows that share an id are compared only with smaller ids, not with
    each other. Rows with a null id are left unchanged and never used as a match source.
    """
    return remove_repeats(
        docs, _find_word_repeats(docs, min_words, anchor_words), Spans.words, "n_words"
    )


def _find_word_repeats(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    rule = RepeatRule(min_words, anchor_words, within_document=False)
    return find_repeats(
        docs.select(*text_key(), F.col("text").alias("content")), _hash_words, rule
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Spans.words(texts)
    return words.hashes(), words.offsets
