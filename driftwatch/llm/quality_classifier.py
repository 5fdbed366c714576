"""Score document quality by aggregating the predictions of a line-level classifier."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.arrays import from_binaries, offsets_to_row_indices, to_binaries
from driftwatch.llm.crf import ChainCrf
from driftwatch.llm.documents import unwrap_row, wrap_row
from driftwatch.llm.line_features import (
    FEATURES,
    extract_line_features,
    with_neighbour_features,
)
from driftwatch.llm.tasks import Columns, map_slices, with_computed

_FEATURE_DTYPE = np.dtype("<f4")
_TRAINING_CHAIN_LINES = 32


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> ChainCrf:
    """Train a line-level CRF on ``labels``, which has ``doc_id`` and a ``quality`` of 1 or 0.

    Whole documents are sampled in order of their id hash, up to ``max_documents`` documents and
    ``max_lines`` lines in total. Only the line features are collected to the driver. Each line
    inherits its document's label, and documents are concatenated into chains so that the model also
    sees transitions between high- and low-quality lines.

    Labels that are null, not 0 or 1, conflicting or unmatched to a document are ignored. Duplicate
    rows count once. If no valid labels remain, the model predicts 0.5 for every line.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .filter("quality = best")
        .select(
            "doc_id", F.col("quality").cast("long"), F.xxhash64("doc_id").alias("turn")
        )
        .orderBy("turn")
        .limit(max_documents)
    )

    def extract_features(
        texts: pa.Array, doc_labels: pa.Array, sort_keys: pa.Array
    ) -> Iterator[Columns]:
        lines = extract_line_features(texts)
        features = lines.features.astype(_FEATURE_DTYPE).ravel()
        yield {
            "turn": sort_keys,
            "quality": doc_labels,
            "lines": np.diff(lines.offsets),
            "features": to_binaries(features, lines.offsets * len(FEATURES)),
        }

    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = (
        map_slices(
            labelled_docs.select("text", "quality", "turn"),
            extract_features,
            "turn long, quality long, lines long, features binary",
        )
        .filter(F.col("lines").between(1, max_lines))
        .groupBy("turn", "quality")
        .agg(F.max(F.struct("lines", "features")).alias("text"))
        .withColumn("lines_so_far", F.sum("text.lines").over(Window.orderBy("turn")))
        .filter(F.col("lines_so_far") <= max_lines)
        .select("turn", "quality", "text.*")
        .toArrow()
        .sort_by("turn")
    )
    features, _ = from_binaries(sample["features"].combine_chunks(), _FEATURE_DTYPE)
    line_labels = sample["quality"].to_numpy().repeat(sample["lines"].to_numpy())
    chain_offsets = np.append(
        np.arange(0, len(line_labels), _TRAINING_CHAIN_LINES), len(line_labels)
    )
    context_features = with_neighbour_features(
        features.reshape(-1, len(FEATURES)), chain_offsets
    )
    return ChainCrf.fit(context_features, line_labels, chain_offsets)


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``line_scores`` and ``score`` columns, computed from each row's full text alone.

    ``line_scores`` holds the probability that each non-blank line is high quality, computed with
    the forward-backward algorithm. ``score`` is their mean, weighted by line length in bytes.

    Null, empty and blank texts score zero. Ids are not used, so they may be null or duplicated.
    Existing columns with the output names are overwritten and all others pass through. Empty input
    produces empty output.
    """
    return unwrap_row(_compute_scores(docs, model))


def drop_low_quality(docs: DataFrame, model: ChainCrf, min_score: float) -> DataFrame:
    """Return the unmodified rows whose `score_quality` score is at least ``min_score``."""
    return (
        _compute_scores(docs, model)
        .filter(F.col("computed.score") >= min_score)
        .select("row.*")
    )


def _compute_scores(docs: DataFrame, model: ChainCrf) -> DataFrame:
    def score_batch(texts: pa.Array) -> Columns:
        features, lengths, offsets = extract_line_features(texts)
        line_scores = model.marginals(
            with_neighbour_features(features, offsets), offsets
        )
        weighted_sums, total_bytes = (
            np.bincount(offsets_to_row_indices(offsets), weights, len(texts))
            for weights in (line_scores * lengths, lengths)
        )
        return {
            "line_scores": pa.ListArray.from_arrays(offsets, line_scores),
            "score": weighted_sums / np.maximum(total_bytes, 1),
        }

    return with_computed(
        wrap_row(docs),
        score_batch,
        ["row.text"],
        "line_scores array<double>, score double",
    )
