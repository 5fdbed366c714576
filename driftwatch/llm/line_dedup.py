"""Deduplicate lines such as headers, menus, quoted email and looping generated text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import (
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
    to_lists,
)
from driftwatch.llm.documents import TEXT_KEY, text_key
from driftwatch.llm.repeats import RepeatRule, remove_repeats, find_repeats
from driftwatch.llm.spans import Spans
from driftwatch.llm.staging import WorkTables, stage
from driftwatch.llm.tasks import Columns, map_slices
from driftwatch.operators.joins import lookup_join
from driftwatch.sources.scratch import staging_scope


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, anchor_lines: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of ``min_lines`` or more lines that also starts earlier.

    Earlier means in a document with a smaller id, or at an earlier position in the same document.
    The first occurrence of every line is kept, and by default all others are removed. Comparison
    ignores leading and trailing whitespace and skips blank lines.

    Runs of two or more lines are found by winnowing line hashes into fingerprints of
    ``anchor_lines`` lines, joining their positions and extending the matches in both directions
    (see `driftwatch.llm.repeats`). Single-line duplicates are found by joining each remaining line
    to the first position of its hash. The search shuffles only hashes; the texts are read once
    before it and once after.

    Adds ``n_lines`` (the non-blank line count before deduplication) and ``n_removed``. Existing
    columns with these names are overwritten and all others pass through. No rows are dropped, and
    empty input produces empty output.

    Null and empty texts are unchanged, and long texts are searched in full. Duplicate rows are
    treated as one document and get the same result; different texts with the same id are ordered by
    hash. Rows with a null id are not deduplicated and do not affect other rows.
    """
    rule = RepeatRule(
        2 if min_lines == 1 else min_lines, anchor_lines, within_document=True
    )
    hashed_docs = map_slices(
        docs.select("text", *text_key()),
        _hash_lines,
        "doc_id long, text_hash int, content array<long>",
    )
    with WorkTables(docs.sparkSession) as work_tables:
        line_hashes = work_tables.stage(hashed_docs)
        with staging_scope(docs.sparkSession):
            runs = work_tables.stage(
                find_repeats(line_hashes, _decode_line_hashes, rule)
            )
        repeats = stage(
            _add_single_line_repeats(runs, line_hashes, work_tables)
            if min_lines == 1
            else runs
        )
    return remove_repeats(docs, repeats, Spans.lines, "n_lines")


def _add_single_line_repeats(
    runs: DataFrame, line_hashes: DataFrame, work_tables: WorkTables
) -> DataFrame:
    """Return each document's ``repeats``: its repeated runs plus duplicate lines outside them.

    A repeated run never contains a line's first occurrence, so lines inside runs can be skipped.
    """
    docs_with_runs = lookup_join(
        line_hashes.filter("doc_id IS NOT NULL"), runs.hint("merge"), TEXT_KEY, "left"
    )
    lines = work_tables.stage(
        map_slices(
            docs_with_runs.select(
                "content", *TEXT_KEY, "repeats.start", "repeats.length"
            ),
            _lines_outside_runs,
            "line long, doc_id long, text_hash int, start int",
        )
    )
    position = F.struct(*TEXT_KEY, "start")
    first_occurrences = (
        lines.groupBy("line")
        .agg(F.min(position).alias("source"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    duplicates = lookup_join(lines, first_occurrences.drop("times"), ["line"]).filter(
        F.col("source") < position
    )
    return (
        runs.select(*TEXT_KEY, F.inline("repeats"))
        .select(*TEXT_KEY, "start", "length")
        .unionByName(duplicates.select(*TEXT_KEY, "start", F.lit(1).alias("length")))
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("repeats"))
    )


def _lines_outside_runs(
    content: pa.Array,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    starts: pa.Array,
    lengths: pa.Array,
) -> Iterator[Columns]:
    hashes, offsets = from_lists(content)
    (run_starts, run_offsets), (run_lengths, _) = from_lists(starts), from_lists(
        lengths
    )
    is_outside_run = np.ones(len(hashes), bool)
    is_outside_run[
        concat_ranges(
            offsets[offsets_to_row_indices(run_offsets)] + run_starts, run_lengths
        )
    ] = False
    row_indices = offsets_to_row_indices(offsets)[is_outside_run]
    yield {
        "line": hashes[is_outside_run],
        "doc_id": doc_ids.take(row_indices),
        "text_hash": text_hashes.take(row_indices),
        "start": np.flatnonzero(is_outside_run) - offsets[row_indices],
    }


def _hash_lines(
    texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
) -> Iterator[Columns]:
    lines = Spans.lines(texts)
    content = to_lists(lines.hashes().view(np.int64), lines.offsets)
    yield {"doc_id": doc_ids, "text_hash": text_hashes, "content": content}


def _decode_line_hashes(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = from_lists(content)
    return hashes.view(np.uint64), offsets
