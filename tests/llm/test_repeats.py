"""Tests for substring and line deduplication, which share their duplicate detection logic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwatch.llm import queries, queries_sql
from driftwatch.llm.line_dedup import remove_repeated_lines
from driftwatch.llm.repeats import RepeatRule, winnow
from driftwatch.llm.spans import Spans
from driftwatch.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    load_example_texts,
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_prose,
)
from tests.llm.statements import run_sql

TEXTS = st.lists(
    st.none() | st.text("aé\x00 \t\n\u00a0", max_size=40), min_size=1, max_size=5
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@given(TEXTS)
@settings(database=None, deadline=None)
def test_spans_match_brute_force_and_only_equal_spans_share_a_hash(texts):
    for split, reference_split in (
        (Spans.words, brute_force.words),
        (Spans.lines, brute_force.lines),
    ):
        spans = split(pa.array(["before", *texts], pa.string())[1:])
        actual = [
            spans.data[a:b].tobytes().decode() for a, b in zip(spans.starts, spans.ends)
        ]
        assert actual == [unit for text in texts for unit in reference_split(text)]
        assert list(np.diff(spans.offsets)) == [
            len(reference_split(text)) for text in texts
        ]
        assert (
            len(set(zip(actual, spans.hashes())))
            == len(set(actual))
            == len(set(spans.hashes()))
        )


def test_winnowing_selects_one_anchor_per_window_at_expected_density():
    unit_hashes = np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
    anchors = winnow(
        unit_hashes, np.array([0, 12, 20_000]), RepeatRule(13, 6, within_document=False)
    )
    assert anchors.first_windows[0] == 12 and anchors.last_windows[-1] == 20_000 - 13
    assert (anchors.first_windows[1:] == anchors.last_windows[:-1] + 1).all()
    assert len(anchors.hashes) / len(unit_hashes) == pytest.approx(2 / 9, rel=0.05)


@pytest.mark.parametrize(
    ("remove", "split", "separator", "size", "anchor"),
    [
        (remove_repeated_passages, brute_force.words, " ", 13, 6),
        (remove_repeated_passages, brute_force.words, "\n", 10, 2),
        (remove_repeated_lines, brute_force.lines, "\n", 9, 3),
        (remove_repeated_lines, brute_force.lines, "\n", 1, 1),
    ],
)
def test_dedup_matches_brute_force_on_two_word_vocabulary(
    spark, remove, split, separator, size, anchor
):
    rng = Random(size)
    texts = {
        n: separator.join(rng.choices("ab", k=rng.randrange(70)))
        for n in range(-20, 20)
    }
    units = {doc_id: split(text) for doc_id, text in texts.items()}
    expected = brute_force.remove_repeated_ngrams(
        units, size, remove is remove_repeated_lines
    )
    actual = remove(corpus(spark, texts), size, anchor).collect()
    assert {row.doc_id: split(row.text) for row in actual} == expected != units
    assert all(
        row.n_removed == len(units[row.doc_id]) - len(split(row.text)) for row in actual
    )


def test_repeated_passage_is_reported_once_at_full_length_with_its_source(spark):
    texts = {
        1: f"{make_numbered_words('p', 20, 32)} has only twelve of its words",
        2: f"first {make_numbered_words('p', 0, 60)} holder",
        3: f"in the middle {make_numbered_words('p', 0, 60)} again",
        4: f"{make_numbered_words('p', 47, 60)} is just long enough",
        5: f"{make_numbered_words('q', 0, 20)} {make_numbered_words('q', 0, 20)}",
    }
    passages_df = find_repeated_passages(corpus(spark, texts))
    columns = ("doc_id", "start", "length", "source_id", "source_start")
    assert rows_of(passages_df, *columns) == [(3, 3, 60, 2, 1), (4, 0, 13, 2, 48)]


def test_frequent_passage_is_kept_only_in_first_document(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = F.when(F.col("id") % 3 == 0, make_numbered_words("p", 0, 55))
    text = F.concat_ws(
        " ", F.col("id").cast("string"), passage, (-F.col("id")).cast("string")
    )
    docs_df = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    counts_df = remove_repeated_passages(docs_df).groupBy("n_removed").count()
    assert rows_of(counts_df, "n_removed", "count") == [(0, 2001), (55, 999)]


def test_frequent_line_is_kept_only_in_first_document(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_texts = {n: f"Top {n}\nEnd {n}" for n in range(3000)}
    texts = base_texts | {
        n: f"Top {n}\nShare this page\nEnd {n}" for n in range(0, 3000, 3)
    }
    deduped_df = remove_repeated_lines(corpus(spark, texts | {3000: "Share this page"}))
    assert dict(rows_of(deduped_df, "doc_id", "text")) == base_texts | {
        0: texts[0],
        3000: "",
    }


def test_line_dedup_job_keeps_only_first_occurrence_of_each_line(spark, examples):
    lines = {
        doc_id: brute_force.lines(text)
        for doc_id, text in load_example_texts(examples).items()
    }
    expected = brute_force.remove_repeated_ngrams(lines, 1, within_document=True)
    actual = queries.line_dedup_texts(spark, examples).collect()
    assert {row.doc_id: brute_force.lines(row.text) for row in actual} == expected
    assert all(
        row.n_lines - row.n_removed == len(expected[row.doc_id]) for row in actual
    )


def test_line_dedup_preserves_layout_and_respects_min_lines(spark):
    texts = {
        1: "Home\nAbout\nFirst page",
        2: "  Home\r\n\nAbout\n\tSecond page\n\nHome\nEnd\n",
        3: "Top\nHome\nAbout\n  Third page\nHome\nAbout\n",
        4: "Again\nAgain\nAgain\nAgain",
    }
    deduped_df = remove_repeated_lines(corpus(spark, texts))
    assert rows_of(deduped_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, texts[1], 3, 0),
        (2, "\tSecond page\nEnd\n", 5, 3),
        (3, "Top\n  Third page", 6, 4),
        (4, "Again", 4, 3),
    ]
    deduped_df = remove_repeated_lines(corpus(spark, texts), min_lines=2)
    assert rows_of(deduped_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, texts[1], 3, 0),
        (2, "\tSecond page\n\nHome\nEnd\n", 5, 2),
        (3, "Top\n  Third page", 6, 4),
        (4, "Again", 4, 3),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_lines])
def test_edge_case_rows_are_unchanged_and_only_later_duplicates_are_emptied(
    spark, remove
):
    unchanged = [
        *make_edge_case_rows(),
        (None, generate_prose(2, 40)),
        (31, generate_prose(4, 40)),
    ]
    duplicates = [(30, generate_prose(1, 60_000)), *[(32, generate_prose(3, 40))] * 2]
    docs_df = corpus(spark, unchanged + duplicates).withColumn(
        "n_removed", F.lit("replaced")
    )
    deduped_df = remove(docs_df).persist()
    assert sorted(rows_of(deduped_df, "doc_id", "text"), key=repr) == sorted(
        unchanged + [(doc_id, "") for doc_id, _ in duplicates], key=repr
    )
    assert rows_of(deduped_df.filter("n_removed > 0"), "doc_id") == [30, 32, 32]
    assert preserves_conflicting_columns(deduped_df)
    assert remove(corpus(spark, [])).isEmpty()
    deduped_df.unpersist()


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor"):
        remove_repeated_passages(corpus(spark, []), min_words=5, anchor_words=6)


def test_passage_dedup_job_matches_reference_sql(spark, examples):
    expected = run_sql(queries_sql.PASSAGE_DEDUP_DIGESTS, examples)
    assert_same_rows(queries.passage_dedup_digests(spark, examples), expected)
