from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.llm import queries
from driftwatch.llm.gray_index import FANOUT, GrayIndex, gray_rank
from driftwatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from driftwatch.operators.groups import MAX_GROUP_ROWS_OPTION
from tests.compare import rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    load_example_texts,
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_prose,
)
from tests.sites import make_dataframe


def generate_random_walk_fingerprints(
    seed: int, n_walks: int, n_steps: int
) -> list[int]:
    """Return distinct fingerprints from random walks with steps around the Hamming threshold."""
    rng, fingerprints = Random(seed), set()
    for _ in range(n_walks):
        fingerprint = rng.getrandbits(64)
        for _ in range(n_steps):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(-50, 50)
    gray_code = F.col("id").bitwiseXOR(F.shiftrightunsigned("id", 1))
    assert ranks_df.filter(gray_rank(gray_code) != F.col("id")).isEmpty()


def test_ancestor_masks_cover_each_fingerprint_bit_once():
    fingerprints = np.array(generate_random_walk_fingerprints(1, 5, 20), np.uint64)
    index = GrayIndex(fingerprints, np.zeros(len(fingerprints)))
    masks = [
        mask[np.arange(len(fingerprints)) // FANOUT**n]
        for n, mask in enumerate(index.masks)
    ]
    assert (sum(np.bitwise_count(mask).astype(int) for mask in masks) == 64).all()
    assert np.bitwise_count(masks[0]).mean() < 32


@pytest.mark.parametrize("max_distance", [0, 4, 5])
def test_index_components_match_brute_force(max_distance):
    fingerprints = generate_random_walk_fingerprints(2, 60, 20)
    labels = GrayIndex(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints))
    ).components(max_distance)
    assert dict(enumerate(labels)) == brute_force.components(
        dict(enumerate(fingerprints)), max_distance
    )


def test_oversized_buckets_are_repartitioned_without_losing_edges(spark, configure):
    configure(
        {
            MAX_GROUP_ROWS_OPTION: "40",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    rng = Random(3)
    every_fifth_bit = sum(1 << bit for bit in range(0, 64, 5))
    skewed = {
        value & ~every_fifth_bit
        for value in generate_random_walk_fingerprints(3, 20, 15)
    }
    fingerprints = sorted(
        skewed
        | {*generate_random_walk_fingerprints(4, 20, 15)}
        | {rng.getrandbits(64) for _ in range(50)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    components_df = fingerprint_components(
        make_dataframe(spark, [(v,) for v in signed], "fingerprint long"), 4
    )
    actual = dict(rows_of(components_df, "fingerprint", "component"))
    expected = brute_force.components(dict(zip(signed, fingerprints)), 4)
    label_pairs = {(actual.get(value, value), expected[value]) for value in signed}
    assert (
        len(label_pairs)
        == len(set(expected.values()))
        == len({label for label, _ in label_pairs})
    )


def test_edge_case_rows_are_fingerprinted_and_one_document_per_group_is_kept(spark):
    edited_text = (
        generate_prose(1, 60_000).replace("the", "THE", 9).replace(" of ", " off ", 1)
    )
    rows = [*make_edge_case_rows(), (50, edited_text), (51, generate_prose(4, 40))]
    docs_df = corpus(spark, rows)
    actual = near_duplicate_groups(docs_df).collect()
    assert sorted(
        (str(row.doc_id), row.fingerprint % 2**64) for row in actual
    ) == sorted((str(doc_id), brute_force.fingerprint(text)) for doc_id, text in rows)
    duplicates = {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    }
    assert duplicates == {1: 0, 2: 0, 50: 7, None: 51}

    deduped_df = drop_near_duplicates(docs_df)
    assert rows_of(deduped_df, "doc_id") == [0, 3, 4, 5, 6, 7, 20, 21, 21, 51]
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert near_duplicate_groups(corpus(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, examples):
    fingerprints = {
        n: brute_force.fingerprint(text)
        for n, text in load_example_texts(examples).items()
    }
    component_ids = brute_force.components(fingerprints, 4)
    components_df = queries.simhash_components(spark, examples)
    actual = rows_of(components_df, "doc_id", "fingerprint", "component_id")
    assert actual == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in sorted(fingerprints)
    ]
