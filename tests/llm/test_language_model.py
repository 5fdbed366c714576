import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwatch.llm import queries
from driftwatch.llm.elias_fano import EliasFano
from driftwatch.llm.language_model import LanguageModel, train_language_model
from driftwatch.llm.ngram_trie import Level, NgramTrie
from driftwatch.llm.staging import WorkTables
from tests.compare import rows_of
from tests.llm.brute_force import TrigramModel
from tests.llm.corpora import corpus, load_example_texts, make_edge_case_rows

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**45), max_size=60)


def assert_scores_match_model(
    actual: list, rows: list, model: TrigramModel, steps_per_decade: int
) -> None:
    """Assert that the scores match the reference model within quantization error.

    Each of a token's three weights may be off by half a quantization step.
    """
    expected = [(str(doc_id), model.scores(text)) for doc_id, text in rows]
    expected.sort(key=lambda pair: (pair[0], pair[1]["n_tokens"]))
    actual = sorted(actual, key=lambda row: (str(row.doc_id), row.n_tokens))
    for row, (doc_id, scores) in zip(actual, expected, strict=True):
        tolerance = 1.5 * row.n_tokens / steps_per_decade
        assert str(row.doc_id) == doc_id
        assert row.score == pytest.approx(scores.pop("score"), abs=tolerance)
        assert {name: row[name] for name in scores} == pytest.approx(scores, rel=1e-9)


@given(NUMBERS, NUMBERS)
@settings(database=None, deadline=None)
def test_elias_fano_round_trips_values_and_finds_successors(values, probes):
    values = np.sort(np.array(values, np.int64))
    encoded = EliasFano.of(values)
    targets = np.concatenate([values, np.array(probes, np.int64)])
    assert list(encoded[np.arange(len(encoded))]) == list(values)
    assert list(encoded.successor(targets)) == list(np.searchsorted(values, targets))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    encoded = EliasFano.of(
        np.cumsum(np.random.default_rng(1).integers(512, size=10_000))
    )
    assert 8 * (len(encoded.low.data) + len(encoded.high)) / len(encoded) < 8 + 2.1


def test_saved_trie_loads_zero_copy_and_sums_path_weights(tmp_path):
    first_level = Level.of(*np.array([[0, 0, 0], [0, 5, 9], [-1, -2, -3]]), above=1)
    second_level = Level.of(*np.array([[0, 0, 2], [4, 7, 0], [10, 20, 30]]), above=3)
    NgramTrie([first_level, second_level]).save((tmp_path / "shard").as_uri())
    trie = NgramTrie.open((tmp_path / "shard").as_uri())
    paths = np.array([[0, 4], [0, 7], [0, 8], [5, 0], [9, 0], [9, 4], [3, 4], [99, 0]])
    assert list(trie.path_weights(paths.T)) == [9, 19, -1, -2, 27, -3, 0, 0]
    assert not trie.levels[1].words.high.flags.owndata


@pytest.mark.parametrize(("discount", "shard_tokens"), [(1.0, 1 << 20), (0.75, 3000)])
def test_scores_match_reference_regardless_of_sharding(
    spark, tmp_path, discount, shard_tokens
):
    rng = Random(1)
    phrases = ["of the", "of the", "A b", "a c d", "É", "é", "of a"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(200))) for _ in range(100)]
    train_rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    test_rows = [
        (1, None),
        (2, "new of the new a b of new"),
        (3, texts[0]),
        (3, texts[0]),
    ]
    reference = TrigramModel([text for _, text in train_rows], discount)

    model_dir = str(tmp_path / "a model")
    _, scores_df = train_language_model(
        corpus(spark, train_rows), model_dir, discount, 10**6, shard_tokens
    )
    assert_scores_match_model(scores_df.collect(), train_rows, reference, 10**6)
    loaded_model = LanguageModel(spark, model_dir)
    assert_scores_match_model(
        loaded_model.score(corpus(spark, test_rows)).collect(),
        test_rows,
        reference,
        10**6,
    )

    for context in [(None,), ("of", "the"), ("new", "a")]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.vocabulary, "new"]
        )
        assert total == pytest.approx(1)


def test_singleton_bigrams_and_trigrams_are_not_pruned(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    train_language_model(corpus(spark, {1: "a b c", 2: "a b d"}), model_dir)
    assert rows_of(spark.read.parquet(f"{model_dir}/shards"), "pairs", "triples") == [
        (6, 5)
    ]


@pytest.mark.parametrize("discount", [0.9, 2])
def test_handles_shards_without_bigrams_or_trigrams(spark, discount):
    rows = list(
        enumerate(["", None, "", "a", "a a a a a a b", "b a c", "a a b", "b a a"])
    )
    _, scores_df = train_language_model(
        corpus(spark, rows), None, discount, 10**6, shard_tokens=2
    )
    reference = TrigramModel([text for _, text in rows], discount)
    assert_scores_match_model(scores_df.collect(), rows, reference, 10**6)


def test_training_does_not_stage_one_row_per_ngram(spark, tmp_path, monkeypatch):
    rng = Random(2)
    words = [f"w{n}" for n in range(100)]
    texts = {doc_id: " ".join(rng.choices(words, k=10_000)) for doc_id in range(4)}
    row_counts, original_stage = [], WorkTables.stage

    def stage_and_count(work_tables, df):
        staged_df = original_stage(work_tables, df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(WorkTables, "stage", stage_and_count)
    train_language_model(corpus(spark, texts), str(tmp_path / "model"))
    (num_trigrams,) = rows_of(
        spark.read.parquet(str(tmp_path / "model" / "shards")), "triples"
    )
    assert num_trigrams > 35_000
    assert max(row_counts) < 1000


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model, scores_df = train_language_model(corpus(spark, []))
    assert scores_df.isEmpty()
    result_df = model.score(corpus(spark, {1: "two words"}))
    assert rows_of(result_df, "n_tokens", "n_known", "train_tokens", "score") == [
        (3, 0, 0, 0)
    ]


def test_job_excludes_holdout_from_training_and_beats_unigram_baseline(spark, examples):
    texts = load_example_texts(examples)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = TrigramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 0.9
    )
    actual = queries.language_model_scores(spark, examples).collect()
    assert_scores_match_model(actual, list(texts.items()), reference, 64)
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
