from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.llm import queries
from driftwatch.llm.crf import ChainCrf
from driftwatch.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from tests.compare import rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_prose,
)
from tests.sites import make_dataframe

LABELS = "doc_id long, quality int"


def generate_low_quality_text(seed: int, length: int) -> str:
    """Generate synthetic low-quality text by uppercasing prose and inserting symbols."""
    return generate_prose(seed, length).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    texts = {
        n: (generate_prose if n % 3 else generate_low_quality_text)(n, 12 + n % 5 * 12)
        for n in range(200)
    }
    labels = [(n, int(n % 3 > 0)) for n in texts]
    return train_quality_classifier(
        corpus(spark, texts), make_dataframe(spark, labels, LABELS)
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6, 3))
    offsets = np.array([0, 4, 4, 5, 6])
    labels = np.array([1, 0, 0, 1, 1, 0])
    parameters = rng.normal(size=7)
    labellings = np.array(list(product((0, 1), repeat=6)))

    def compute_probs(params: np.ndarray) -> np.ndarray:
        pair_scores = (
            params[3:].reshape(2, 2)[labellings[:, :3], labellings[:, 1:4]].sum(axis=1)
        )
        potentials = np.exp(labellings @ features @ params[:3] + pair_scores)
        return potentials / potentials.sum()

    def compute_loss(params: np.ndarray) -> float:
        return -np.log(compute_probs(params)[(labellings == labels).all(axis=1)][0])

    crf = ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))
    assert crf.marginals(features, offsets) == pytest.approx(
        compute_probs(parameters) @ labellings
    )
    actual_loss, gradient = crf.loss(features, labels, offsets)
    steps = np.eye(7) * 1e-6
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert actual_loss == pytest.approx(compute_loss(parameters))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_mixed_text_is_scored_per_line_and_weighted_by_line_length(spark, model):
    text = "\n\n".join(
        [
            generate_prose(900, 36),
            generate_low_quality_text(901, 24),
            generate_prose(902, 24),
        ]
    )
    (row,) = score_quality(corpus(spark, {1: text}), model).collect()
    assert list(np.round(row.line_scores)) == [1, 1, 1, 0, 0, 1, 1]
    lengths = [len(line) for line in brute_force.lines(text)]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, model):
    docs_df = corpus(spark, make_edge_case_rows()).withColumn("score", F.lit("given"))
    scored_df = score_quality(docs_df, model)
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(
        make_edge_case_rows()
    ) and preserves_conflicting_columns(scored_df)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.score for row in scored_rows if not brute_force.words(row.text)] == [
        0,
        0,
        0,
    ]
    retained = rows_of(drop_low_quality(docs_df, model, 0.3), "doc_id", "score")
    assert {(None, "given"), (7, "given"), (20, "given")} <= set(retained) and (
        0,
        "given",
    ) not in retained
    assert score_quality(corpus(spark, []), model).isEmpty()


def test_invalid_labels_are_ignored_and_untrained_model_scores_one_half(spark):
    docs_df = corpus(spark, {n: generate_prose(n, 30) for n in range(4)} | {4: None})
    labels = [(0, None), (1, 7), (2, 0), (2, 1), (4, 1), (99, 0), (None, 0)]
    untrained_model = train_quality_classifier(
        docs_df, make_dataframe(spark, labels, LABELS)
    )
    assert rows_of(score_quality(docs_df, untrained_model), "score") == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
    ]


def test_training_sample_respects_limits_and_deduplicates_rows(spark, monkeypatch):
    monkeypatch.setattr(ChainCrf, "fit", lambda features, labels, offsets: len(labels))
    docs_df = corpus(spark, [(n, generate_prose(n, 36)) for n in range(20)] * 2)
    labels_df = make_dataframe(spark, [(n, n % 2) for n in range(20)] * 2, LABELS)
    assert train_quality_classifier(docs_df, labels_df, max_documents=5) == 15
    assert train_quality_classifier(docs_df, labels_df, max_lines=11) == 9


def test_job_has_high_per_class_recall_on_held_out_labels(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    labelled_df = queries.quality_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    recall = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recalls = (
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(recall.alias("right"))
        .collect()
    )
    assert len(recalls) == 2 and all(row.right >= 0.9 for row in recalls)
