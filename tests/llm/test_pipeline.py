from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from driftwatch.llm.queries import quality_scores
from driftwatch.llm.staging import stage
from tests.compare import rows_of
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_prose,
)
from tests.sites import make_arrow_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def deliver(
    input_dir: Path, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    pq.write_table(make_arrow_table(rows, DOCUMENTS), input_dir / "documents.parquet")
    labels_table = make_arrow_table(list(labels.items()), "doc_id long, quality int")
    pq.write_table(labels_table, input_dir / "labels.parquet")
    return str(input_dir)


def test_each_stage_removes_its_target_defect_from_previous_output(spark, tmp_path):
    clean = {n: generate_prose(n, 60) for n in range(40)}
    # Synthetic defects: low-quality text, a repeated header, a near duplicate, a repeated passage.
    low_quality = {n: generate_prose(n, 60).replace(" ", "$$$ ") for n in range(40, 60)}
    long_text = generate_prose(70, 3000, line=3000)
    passage = " ".join(clean[1].split()[5:58])
    header = "\n".join(clean[0].split("\n")[:2])
    texts = (
        clean
        | low_quality
        | {60: None, 61: clean[2], 62: f"{header}\n{generate_prose(62, 24)}"}
    )
    texts |= {
        63: long_text,
        64: f"{long_text} Yes.",
        65: f"{generate_prose(65, 12)} {passage} {generate_prose(66, 12)}",
    }
    input_dir = deliver(tmp_path, texts, {n: int(n in clean) for n in range(0, 60, 2)})

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected_changes = [
        ({*low_quality, 60}, {}),
        ({61}, {62: generate_prose(62, 24)}),
        ({64}, {}),
        (set(), {65: f"{generate_prose(65, 12)} {generate_prose(66, 12)}"}),
    ]
    for (_, run_stage), (dropped_ids, updates) in zip(
        cleaning_stages, expected_changes, strict=True
    ):
        cleaned_df = stage(run_stage(spark, docs_df, input_dir))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids} | updates
        assert cleaned_df.dtypes == docs_df.dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert rows_of(cleaned_df, "doc_id", "text", "n_chars") == expected
        docs_df = cleaned_df
    assert set(rows_of(pack(spark, docs_df, input_dir), "doc_id")) == texts.keys()


def test_line_dedup_stage_removes_shared_line_and_drops_emptied_document(
    spark, tmp_path
):
    base_texts = {n: f"Top {n}\nEnd {n}" for n in range(30)}
    texts = base_texts | {
        n: f"Top {n}\nShare this page\nEnd {n}" for n in range(0, 30, 3)
    }
    docs_df = corpus(spark, texts | {30: "Share this page"})
    deduped_df = corpus_pipeline.dedup_lines(spark, docs_df, str(tmp_path))
    assert dict(rows_of(deduped_df, "doc_id", "text")) == base_texts | {0: texts[0]}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name
):
    docs_df = corpus(spark, make_edge_case_rows()).selectExpr(
        "*", "'mine' AS n_removed", "0 AS score"
    )
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, deliver(tmp_path, {}, {}))
    )
    assert {7, 20, 21} <= set(rows_of(result_df, "doc_id"))
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
            result_df
        )
        assert set(rows_of(result_df, "n_removed", "score")) == {("mine", 0)}


def test_pipeline_packs_most_examples_and_handles_empty_input(
    spark, examples, tmp_path
):
    packed_ids = set(rows_of(corpus_pipeline.run(spark, examples), "doc_id"))
    rejected_ids = rows_of(
        quality_scores(spark, examples).filter("predicted = 0"), "doc_id"
    )
    assert (
        len(packed_ids) > 140 and rejected_ids and packed_ids.isdisjoint(rejected_ids)
    )
    assert corpus_pipeline.run(spark, deliver(tmp_path, {}, {})).isEmpty()
