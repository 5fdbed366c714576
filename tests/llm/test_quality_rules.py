import re
from random import Random

import pytest
from pyspark.sql import functions as F

from driftwatch.llm import queries, queries_sql
from driftwatch.llm.quality_rules import QualityRule, apply_quality_rules
from tests.compare import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_prose,
)
from tests.llm.statements import run_sql


def test_counts_match_brute_force_for_edge_case_and_repetitive_texts(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("aab#  \n", k=rng.randrange(90))) for _ in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        (30, "a b " * 30_000),
        *enumerate(random_texts, 100),
    ]
    result_df = apply_quality_rules(
        corpus(spark, rows).withColumn("KEPT", F.lit("replaced"))
    )
    actual = result_df.collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(result_df)
    for row in actual:
        expected_counts = brute_force.text_counts(row.text)
        assert {name: row[name] for name in expected_counts} == expected_counts
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert row.kept == (not row.failed_rules)


def test_each_rule_rejects_violations_and_accepts_boundary_values(spark):
    text = generate_prose(5, 120)
    lines = text.split("\n")
    repeated_phrase = "a1 a2 a3 a4 a5 " * 2
    cases = [
        (text, []),
        (generate_prose(5, 10), []),
        (generate_prose(5, 9), ["too_short"]),
        (repeated_phrase + generate_prose(5, 40), []),
        (repeated_phrase + generate_prose(5, 39), ["repetitive"]),
        (text + "#" * 12, []),
        (text + "#" * 13, ["many_symbols"]),
        (text + "x" * 1000, ["odd_word_length"]),
        (text.upper(), ["shouting", "few_stop_words"]),
        ("\n".join([text, *"ynyysnnsyssnysyns"]), ["duplicate_lines"]),
        ("\n".join(f" • {line}" for line in lines), ["bullet_list"]),
        ("\n".join(f"{line}..\r" for line in lines), ["cut_off_lines"]),
    ]
    result_df = apply_quality_rules(
        corpus(spark, list(enumerate(text for text, _ in cases)))
    )
    assert rows_of(result_df, "doc_id", "failed_rules") == list(
        enumerate(rules for _, rules in cases)
    )


def test_custom_rules_replace_defaults(spark):
    docs_df = corpus(spark, {1: "ab", 2: "abc", 3: None})
    result_df = apply_quality_rules(
        docs_df, [QualityRule("wordy", "word_length", most=2)], base_rules=[]
    )
    assert rows_of(result_df.where("kept"), "doc_id") == [1, 3]
    with pytest.raises(ValueError, match="measure"):
        QualityRule("typo", "wordlength")


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, examples, capsys
):
    verdicts_df = queries.quality_rule_verdicts(spark, examples)
    expected = run_sql(queries_sql.TEXT_COUNTS, examples)
    assert_same_rows(verdicts_df.drop("kept", "failed_rules"), expected)
    verdicts_df.where("kept").explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
