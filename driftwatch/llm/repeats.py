"""Find repeated sequences of words or lines across a corpus using seed-and-extend matching.

A *unit* is a word or a line, compared by its 64-bit hash. A *window* is a sequence of units of the
minimum repeat length.

1. **Winnow.** Select the n-gram with the lowest hash in each window as its *anchor*. Adjacent
   windows usually share an anchor, so anchors are sparse. Identical windows always do, so no
   repeat is missed (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
2. **Seed.** Keep only recurring anchors and attach the context units on both sides.
3. **Extend.** Join each seed to the first occurrence of its anchor, and extend the match left and
   right while the units are equal.
4. **Reseed.** Windows not covered by that match may still equal each other, e.g. when many
   documents share a passage but the first contains only a fragment. Match them again, using the
   whole window as the anchor.
5. **Chain.** Merge overlapping matches on the same diagonal into maximal repeats.

Each occurrence joins to a single source, so even a passage shared by a third of the corpus costs
one row per occurrence, and no step collects all occurrences of an anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binaries,
)
from driftwatch.llm.documents import TEXT_KEY, text_key, unwrap_row, wrap_row
from driftwatch.llm.spans import Spans
from driftwatch.llm.staging import WorkTables, stage
from driftwatch.llm.tasks import Columns, map_slices, with_computed
from driftwatch.operators.joins import lookup_join

# Maps a batch of document contents to a flat array of unit hashes and per-document offsets.
Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_UNIT_BYTES = 8


@dataclass(frozen=True)
class RepeatRule:
    """Configuration for repeat detection.

    Attributes:
        window: Minimum repeat length, in units.
        anchor: Anchor length, in units. Affects only performance: shorter lengths produce fewer
            anchors but more chance matches.
        within_document: Whether to also detect repeats within the same document.
    """

    window: int
    anchor: int
    within_document: bool

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "an anchor must be at least one unit long, and at most a whole repeat"
            )

    @property
    def reach(self) -> int:
        """The number of units in a window, excluding its anchor."""
        return self.window - self.anchor


class Anchors(NamedTuple):
    """Anchors and the windows that selected them. Positions are unit indices within the batch."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def winnow(units: np.ndarray, offsets: np.ndarray, rule: RepeatRule) -> Anchors:
    """Select the lowest-hash n-gram of each window within a document, taking the leftmost on ties."""
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - rule.window + 1, 0)
    )
    padded = np.concatenate([units, np.zeros(rule.window, np.uint64)])
    ngram_hashes = np.zeros(len(units) + rule.reach, np.uint64)
    for shift in range(rule.anchor):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[shift:][: len(ngram_hashes)]

    # Pack each n-gram's window offset into the low bits, so the minimum also gives its position.
    offset_mask = np.uint64((1 << rule.reach.bit_length()) - 1)
    ranks = ngram_hashes & ~offset_mask
    min_ranks = ranks[: len(units)].copy()
    for shift in range(1, rule.reach + 1):
        np.minimum(
            min_ranks, ranks[shift:][: len(units)] | np.uint64(shift), out=min_ranks
        )
    selected = window_starts + (min_ranks[window_starts] & offset_mask).view(np.int64)

    runs = run_offsets(selected)
    positions = selected[runs[:-1]]
    rows = np.searchsorted(offsets, positions, side="right") - 1
    hashes = (ngram_hashes[positions] >> 1).view(np.int64)
    return Anchors(
        hashes, rows, positions, window_starts[runs[:-1]], window_starts[runs[1:] - 1]
    )


def find_repeats(contents_df: DataFrame, hasher: Hasher, rule: RepeatRule) -> DataFrame:
    """Return `TEXT_KEY` and ``repeats`` for each document that contains a repeat.

    The input needs the `TEXT_KEY` and ``content`` columns. Each repeat has a ``start`` and
    ``length`` in units, plus the ``source_id`` and ``source_start`` where its windows first occur.
    Repeats are sorted, and may overlap if their sources differ.
    """
    contents_df = contents_df.filter(F.isnotnull("doc_id"))
    with WorkTables(contents_df.sparkSession) as work_tables:
        shared_df = work_tables.stage(_find_shared_anchors(contents_df, hasher, rule))
        seeds_df = work_tables.stage(_build_seeds(contents_df, shared_df, hasher, rule))
        extended_df = work_tables.stage(_extend_seeds(seeds_df, rule))
        work_tables.drop(shared_df, seeds_df)
        matches_df = extended_df.filter("window IS NULL").unionByName(
            _match_remaining_windows(extended_df)
        )
        if rule.within_document:
            has_earlier_source = F.col("source") < F.struct(*TEXT_KEY, "start")
        else:
            has_earlier_source = F.col("source.doc_id") < F.col("doc_id")
        return stage(_merge_adjacent_matches(matches_df.filter(has_earlier_source)))


def remove_repeats(
    docs: DataFrame,
    repeats_df: DataFrame,
    split: Callable[[pa.Array], Spans],
    count_col: str,
) -> DataFrame:
    """Remove repeats from ``text``, adding ``count_col`` (original unit count) and ``n_removed``."""

    def remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> Columns:
        units = split(texts)
        deduped_texts = texts.cast(pa.binary()).to_pylist()
        n_removed = [0] * len(texts)
        for row, (row_starts, row_lengths) in enumerate(
            zip(starts.to_pylist(), lengths.to_pylist())
        ):
            if row_starts:
                intervals = _merge_intervals(row_starts, row_lengths)
                deduped_texts[row] = units.text_without(row, intervals)
                n_removed[row] = sum(stop - start for start, stop in intervals)
        return {
            "text": deduped_texts,
            count_col: np.diff(units.offsets),
            "n_removed": n_removed,
        }

    inputs = ["row.text", "repeats.start", "repeats.length"]
    schema = f"text string, {count_col} long, n_removed long"
    # Use a sort-merge join: repeats grow with the corpus, and file size poorly predicts memory use.
    joined_df = lookup_join(
        wrap_row(docs, *text_key()), repeats_df.hint("merge"), TEXT_KEY, "left"
    )
    return unwrap_row(with_computed(joined_df, remove_spans, inputs, schema))


def _find_shared_anchors(
    contents_df: DataFrame, hasher: Hasher, rule: RepeatRule
) -> DataFrame:
    """Collect each document's recurring anchors into ``shared``.

    An anchor is bit-inverted, and therefore negative, in the first document that contains it.
    """

    def extract_anchors(content: pa.Array, doc_ids: pa.Array) -> Iterator[Columns]:
        anchors = winnow(*hasher(content), rule)
        yield {"anchor": anchors.hashes, "doc_id": doc_ids.take(anchors.rows)}

    anchors_df = map_slices(
        contents_df.select("content", "doc_id"),
        extract_anchors,
        "anchor long, doc_id long",
    )
    is_recurring = (
        F.count("*") > 1 if rule.within_document else F.min("doc_id") < F.max("doc_id")
    )
    recurring_df = (
        anchors_df.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_id"), is_recurring.alias("recurs"))
        .filter("recurs")
    )
    shared_anchors = F.expr(
        "collect_set(if(doc_id = first_id, ~anchor, anchor)) AS shared"
    )
    return (
        lookup_join(anchors_df, recurring_df, ["anchor"])
        .groupBy("doc_id")
        .agg(shared_anchors)
    )


def _build_seeds(
    contents_df: DataFrame, shared_df: DataFrame, hasher: Hasher, rule: RepeatRule
) -> DataFrame:
    """Return each occurrence of a shared anchor with its windows' context, ordered outwards."""

    def extract_seeds(
        content: pa.Array,
        text_hashes: pa.Array,
        doc_ids: pa.Array,
        shared_anchors: pa.Array,
    ) -> Iterator[Columns]:
        units, offsets = hasher(content)
        anchors = winnow(units, offsets, rule)
        signed_hashes, bounds = from_lists(shared_anchors)
        keys = np.where(
            signed_hashes < 0, ~signed_hashes, signed_hashes
        ) + offsets_to_row_indices(bounds)
        key_indices = (
            pc.index_in(anchors.hashes + anchors.rows, pa.array(keys))
            .fill_null(-1)
            .to_numpy()
        )
        is_seed = key_indices >= 0
        hashes, rows, positions, first_windows, last_windows = (
            field[is_seed] for field in anchors
        )

        unique_indices, first_occurrences = np.unique(
            key_indices[is_seed], return_index=True
        )
        is_first = np.zeros(len(hashes), bool)
        is_first[first_occurrences] = signed_hashes[unique_indices] < 0

        def extract_context(
            starts: np.ndarray, lengths: np.ndarray, step: int
        ) -> pa.Array:
            return to_binaries(
                units[concat_ranges(starts, lengths, step)], lengths_to_offsets(lengths)
            )

        yield {
            "anchor": hashes,
            "doc_id": doc_ids.take(rows),
            "text_hash": text_hashes.take(rows),
            "position": positions - offsets[rows],
            "is_first": is_first,
            "before": extract_context(positions - 1, positions - first_windows, -1),
            "after": extract_context(
                positions + rule.anchor, last_windows + rule.reach - positions, 1
            ),
        }

    texts_df = contents_df.groupBy("doc_id").agg(
        F.collect_set(F.struct("content", "text_hash")).alias("texts")
    )
    return map_slices(
        texts_df.join(shared_df, "doc_id").select(
            F.inline("texts"), "doc_id", "shared"
        ),
        extract_seeds,
        "anchor long, doc_id long, text_hash int, position int, is_first boolean, "
        "before binary, after binary",
    )


def _extend_seeds(seeds_df: DataFrame, rule: RepeatRule) -> DataFrame:
    """Extend each seed against the first occurrence of its anchor.

    Returns the matches that reach the minimum length, plus a row for each uncovered ``window``.
    """
    sources_df = seeds_df.filter("is_first").withColumnsRenamed(
        {name: f"first_{name}" for name in seeds_df.columns if name != "anchor"}
    )
    candidates_df = (
        seeds_df if rule.within_document else seeds_df.filter("NOT is_first")
    )
    left = F.col("left")
    right = F.col("right")
    lead = F.col("lead")
    match_lengths = F.struct(
        _common_prefix_length("before", "first_before", rule.reach).alias("left"),
        _common_prefix_length("after", "first_after", rule.reach).alias("right"),
    )

    # `lead` identifies a window by its number of units before the anchor. Null marks the match row.
    all_leads = F.sequence(rule.reach - _count_units("after"), _count_units("before"))
    is_partial = left + right < _count_units("before") + _count_units("after")
    is_uncovered = (lead > left) | (rule.reach - lead > right)
    context = _take_prefix("before", lead), _take_prefix("after", rule.reach - lead)
    source = F.struct(
        F.col("first_doc_id").alias("doc_id"),
        F.col("first_text_hash").alias("text_hash"),
        (F.col("first_position") - left).alias("start"),
    )
    return (
        lookup_join(candidates_df, sources_df, ["anchor"])
        .select("*", F.inline(F.array(match_lengths)))
        .withColumn(
            "lead", F.explode_outer(F.when(is_partial, F.array_append(all_leads, None)))
        )
        .filter(F.coalesce(is_uncovered, left + right >= rule.reach))
        .select(
            *TEXT_KEY,
            (F.col("position") - F.coalesce(lead, left)).alias("start"),
            F.nvl2(lead, F.lit(rule.window), left + rule.anchor + right).alias(
                "length"
            ),
            F.when(lead.isNull(), source).alias("source"),
            F.when(lead.isNotNull(), F.xxhash64("anchor", lead, *context)).alias(
                "window"
            ),
        )
    )


def _common_prefix_length(context_col: str, other_col: str, max_units: int) -> Column:
    """Return the length, in units, of the common prefix of two context columns."""
    length = F.when(F.col(context_col) == F.col(other_col), _count_units(context_col))
    for i in range(max_units):
        length = length.when(
            _take_prefix(context_col, i + 1) != _take_prefix(other_col, i + 1), i
        )
    return length


def _count_units(context_col: str) -> Column:
    return (F.octet_length(context_col) / _UNIT_BYTES).cast("int")


def _take_prefix(context_col: str, n_units: Column | int) -> Column:
    return F.substring(context_col, 1, n_units * _UNIT_BYTES)


def _match_remaining_windows(extended_df: DataFrame) -> DataFrame:
    """Join each unmatched window to the first identical one."""
    windows_df = extended_df.filter("window IS NOT NULL").drop("source")
    sources_df = (
        windows_df.groupBy("window")
        .agg(
            F.min(F.struct(*TEXT_KEY, "start")).alias("source"),
            F.count("*").alias("times"),
        )
        .filter("times > 1")
    )
    return lookup_join(windows_df, sources_df.drop("times"), ["window"])


def _merge_adjacent_matches(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches on the same diagonal and collect them per document."""
    diagonal_key = [*TEXT_KEY, "source_id", "shift"]
    window_spec = Window.partitionBy(*diagonal_key).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeat = F.struct(
        "start",
        F.expr("stop - start AS length"),
        "source_id",
        F.expr("start + shift AS source_start"),
    )
    return (
        matches_df.selectExpr(
            *TEXT_KEY,
            "start",
            "start + length AS stop",
            "source.doc_id AS source_id",
            "source.start - start AS shift",
        )
        .repartition(*TEXT_KEY)
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*diagonal_key, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_list(repeat)).alias("repeats"))
    )


def _merge_intervals(starts: list[int], lengths: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, length in zip(starts, lengths):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], start + length)
        else:
            merged.append((start, start + length))
    return merged
