"""Per-line feature extraction for the quality classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftwatch.llm.arrays import offsets_to_row_indices
from driftwatch.llm.spans import Spans
from driftwatch.llm.stop_words import STOP_WORDS, with_capitalized_variants

FEATURES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "stop_words",
    "doubled_words",
    "repeated_words",
    "ends_sentence",
    "repeated_line",
)

# Byte classes. Unlisted bytes belong to class 0.
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "exclamations": b"!?",
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SENTENCE_ENDS = list(b".!?\"')")
_STOP_WORD_HASHES = pa.array(
    Spans.words(pa.array(with_capitalized_variants(STOP_WORDS))).hashes()
)


class LineFeatures(NamedTuple):
    """The `FEATURES` vector and byte length of each non-blank line, with per-text offsets."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for every non-blank line, each scaled to roughly [0, 1]."""
    words = Spans.words(texts)
    word_offsets = words.line_offsets()
    lines = words.grouped(word_offsets)
    n_words = np.diff(word_offsets)
    lengths = lines.ends - lines.starts
    line_indices = offsets_to_row_indices(word_offsets)
    hashes = words.hashes()

    def mean_by_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, word_offsets[:-1], dtype=np.int64) / n_words

    byte_classes = _CLASS_OF_BYTE[words.data]
    byte_indices = np.flatnonzero(byte_classes > 0)
    bin_offsets = (np.searchsorted(lines.starts, byte_indices, side="right") - 1) * len(
        _CLASSES
    )
    class_counts = np.bincount(
        bin_offsets + byte_classes[byte_indices] - 1,
        minlength=len(lengths) * len(_CLASSES),
    )
    class_ratios = class_counts.reshape(-1, len(_CLASSES)).T / lengths

    equals_previous = np.diff(hashes, prepend=np.uint64(0)) == 0
    equals_previous[word_offsets[:-1]] = False
    features = dict(zip(_CLASSES, np.sqrt(class_ratios))) | {
        "words": np.log(n_words) / 5,
        "word_length": np.log(mean_by_line(words.ends - words.starts)) / 2,
        "stop_words": mean_by_line(
            pc.is_in(hashes, _STOP_WORD_HASHES).to_numpy(zero_copy_only=False)
        ),
        "doubled_words": mean_by_line(equals_previous),
        "repeated_words": mean_by_line(_seen_before(hashes, line_indices)),
        "ends_sentence": np.isin(words.data[lines.ends - 1], _SENTENCE_ENDS),
        "repeated_line": _seen_before(
            lines.hashes(), offsets_to_row_indices(lines.offsets)
        ),
    }
    return LineFeatures(
        np.column_stack([features[name] for name in FEATURES]), lengths, lines.offsets
    )


def with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term with the features of the current, previous and next line in each chain.

    At chain boundaries, the line's own features replace those of the missing neighbour.
    """
    indices = np.arange(len(features))
    chain_ids = offsets_to_row_indices(offsets)
    prev_indices = np.maximum(indices - 1, offsets[chain_ids])
    next_indices = np.minimum(indices + 1, offsets[chain_ids + 1] - 1)
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )


def _seen_before(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag hashes seen earlier in their group. Relies on codes being assigned in first-seen order."""
    codes = pc.dictionary_encode(
        pa.array(hashes + group_ids.view(np.uint64))
    ).indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
