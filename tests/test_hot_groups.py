"""Test operators that split skewed groups across tasks against brute-force results."""

import statistics
from collections import Counter
from datetime import date
from itertools import groupby, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators.clipping import sigma_clip
from driftwatch.operators.components import connected_components
from driftwatch.operators.episodes import find_degraded_episodes
from driftwatch.operators.groups import (
    MAX_GROUP_ROWS_OPTION,
    dispatch_by_group_size,
    with_row_number,
)
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.quantiles import exact_quantiles, median_and_mad
from driftwatch.operators.sessions import with_session_start
from driftwatch.operators.zone_effects import estimate_zone_effects
from driftwatch.plans import diagnosis, diagnosis_sql
from tests.compare import rows_of, run_sql
from tests.rows import to_datetime
from tests.sites import make_dataframe


@pytest.fixture(autouse=True)
def many_small_tasks(configure):
    configure(
        {
            MAX_GROUP_ROWS_OPTION: "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def groups() -> dict[str, list[float]]:
    rng = Random(4)
    return {
        "hot": [rng.gauss(10, 1) for _ in range(400)] + [40.0, 900.0, 1e6, -3e4],
        "hot with ties": [float(rng.randrange(3)) for _ in range(301)],
        "hot and constant": [0.1] * 100,
        "small": [rng.gauss(5, 1) for _ in range(30)] + [90.0, 4000.0],
        "single": [-2.0],
    }


def groups_to_dataframe(spark, groups: dict):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_dataframe(spark, rows, "series string, value double")


def test_oversized_groups_bypass_the_collecting_handler(spark, groups):
    def make_handler(step: str):
        return lambda df: df.withColumn("step", F.lit(step))

    tagged_df = dispatch_by_group_size(
        groups_to_dataframe(spark, groups),
        ["series"],
        make_handler("small"),
        make_handler("large"),
    )
    assert Counter(rows_of(tagged_df, "series", "step")) == {
        (name, "large" if len(values) > 40 else "small"): len(values)
        for name, values in groups.items()
    }


def test_quantiles_are_exact(spark, groups):
    groups[None] = groups["hot"][1:]
    probabilities = {"low": 0.0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "high": 1.0}
    actual = exact_quantiles(
        groups_to_dataframe(spark, groups), ["series"], probabilities
    ).collect()
    assert {row.series: row.samples for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.series], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


def test_quantiles_are_exact_when_group_far_exceeds_sketch_size(spark, configure):
    configure({MAX_GROUP_ROWS_OPTION: "100000"})
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "0 AS key", "id * exp(randn(1)) AS value"
    )
    probabilities = {"p50": 0.5, "low": 0.0, "p95": 0.95, "p9999": 0.9999}
    expected = np.quantile(df.toArrow()["value"], list(probabilities.values()))
    actual = rows_of(exact_quantiles(df, ["key"], probabilities), *probabilities)
    assert actual == [pytest.approx(tuple(expected), rel=1e-12)]


def test_median_absolute_deviations_are_exact(spark, groups):
    actual = median_and_mad(groups_to_dataframe(spark, groups), ["series"]).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = np.array(groups[row.series])
        expected = np.median(values), np.median(np.abs(values - np.median(values)))
        assert (row.median, row.mad) == pytest.approx(expected, rel=1e-12)


def test_sigma_clip_iterates_until_no_outliers_remain(spark, groups):
    def clip(values: list[float], iterations: int = 0) -> tuple:
        mean = statistics.mean(values)
        stddev = statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        return (
            clip(inliers, iterations + 1)
            if inliers != values
            else (len(inliers), iterations, mean, stddev)
        )

    actual = {
        name: stats
        for name, *stats in sigma_clip(groups_to_dataframe(spark, groups), 3).collect()
    }
    assert actual.keys() == groups.keys()
    assert actual.pop("single") == [1, 0, 0, -2.0, None]
    for name, (inlier_count, outlier_count, *stats) in actual.items():
        assert (inlier_count, *stats) == pytest.approx(
            clip(groups[name]), rel=1e-9, abs=0
        )
        assert inlier_count + outlier_count == len(groups[name])


def test_row_numbers_are_consecutive_with_many_ties(spark, groups):
    numbered_df = with_row_number(
        groups_to_dataframe(spark, groups), ["series"], [F.desc("value")], "number"
    )
    assert rows_of(numbered_df, "series", "number", "value") == sorted(
        (name, row_number, value)
        for name, values in groups.items()
        for row_number, value in enumerate(sorted(values, reverse=True), 1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_key_when_aqe_skew_join_is_disabled(
    spark, configure, how
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(0, 3000, 1, 16).selectExpr("id", key_expr)
    lookup_df = spark.range(2000).selectExpr("id div 2 AS key", "id AS found")

    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert rows_of(joined_df, *expected_df.columns) == rows_of(
        expected_df, *expected_df.columns
    )
    assert (
        max(Counter(rows_of(joined_df, "key", F.spark_partition_id())).values()) <= 500
    )


def test_episodes_are_merged_across_chunk_boundaries(spark):
    rng = Random(5)
    run_lengths = [1, 2, 300, 1, 1, 250, *rng.choices(range(1, 6), k=99), 90]
    flags = [
        index % 2 == 1
        for index, length in enumerate(run_lengths)
        for _ in range(length)
    ]
    flags_by_series = {
        "hot": flags,
        "inverse": [not flag for flag in flags],
        "single": [True],
    }
    rows, expected = [], []
    for name, degraded in flags_by_series.items():
        rows += [
            (name, to_datetime(n // 3), f"{n:04}", n, flag)
            for n, flag in enumerate(degraded)
        ]
        for flag, indices in groupby(range(len(degraded)), degraded.__getitem__):
            start, *rest = indices
            stop = start + len(rest) + 1
            recovered_at = stop // 3 if stop < len(degraded) else None
            expected += [
                (name, f"{start:04}", stop - start, stop - 1, recovered_at)
            ] * flag

    schema = "series string, time timestamp, sample_uri string, value double, degraded boolean"
    episodes_df = find_degraded_episodes(make_dataframe(spark, rows, schema))
    columns = (
        "series",
        "first_sample_uri",
        "samples",
        "high",
        F.unix_seconds("recovered_at"),
    )
    assert rows_of(episodes_df, *columns) == sorted(expected)


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    expected_starts = {
        0: 0,
        60: 0,
        119: 0,
        179.000001: 179,
        180: 179,
        240: 179,
        900: 900,
    }
    df = make_dataframe(
        spark,
        [("a", to_datetime(time)) for time in expected_starts],
        "key string, time timestamp",
    )
    sessions_df = with_session_start(df, ["key"], 60).orderBy("time")
    assert rows_of(sessions_df, F.unix_seconds("session_start")) == list(
        expected_starts.values()
    )


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain = Random(6).sample(range(1000), 120)
    star = list(range(1000, 1200))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (2000, 2001),
        (2001, 2000),
    ]
    components_df = connected_components(
        make_dataframe(spark, edges, "a bigint, b bigint")
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert rows_of(members_df, "nodes") == [sorted(chain), star, [2000, 2001]]


def ridge_effects(pairs: list[tuple]) -> dict[tuple, float]:
    """Compute ridge regression effects per day and zone from the dense normal equations."""
    effects = {}
    for day, day_pairs in groupby(sorted(pairs), lambda pair: pair[0]):
        _, senders, receivers, changes = zip(*day_pairs)
        zones = sorted({*senders, *receivers})
        design = np.array(
            [[z in endpoints for z in zones] for endpoints in zip(senders, receivers)],
            float,
        )
        coefficients = np.linalg.solve(
            design.T @ design + np.eye(len(zones)), design.T @ changes
        )
        effects |= {(day, zone): effect for zone, effect in zip(zones, coefficients)}
    return effects


def test_distributed_zone_effects_for_large_day_match_dense_solution(spark):
    rng = Random(7)
    large_day_pairs = [
        pair for pair in permutations("abcdefgh", 2) if pair != ("a", "b")
    ]
    pairs_by_day = {
        date(2024, 1, 1): large_day_pairs,
        date(2024, 1, 2): [("a", "b"), ("b", "c"), ("x", "y")],
    }
    pairs = [
        (day, *endpoints, rng.gauss(0, 1))
        for day in pairs_by_day
        for endpoints in pairs_by_day[day]
    ]
    effects_df = estimate_zone_effects(
        make_dataframe(
            spark, pairs, "day date, sender string, receiver string, y double"
        )
    )
    effects = {(row.day, row.zone): row.effect for row in effects_df.collect()}
    assert effects == pytest.approx(ridge_effects(pairs), abs=1e-9)


def test_zone_slowdowns_match_ridge_solution_on_messy_tables(spark, messy_dir):
    pairs = run_sql(diagnosis_sql.ZONE_PAIR_CHANGES, messy_dir).to_pylist()
    pairs = [tuple(pair.values()) for pair in pairs]
    actual = diagnosis.zone_slowdown_attribution(spark, messy_dir).collect()

    effects = {(row.day, row.zone): np.log(row.slowdown) for row in actual}
    assert effects == pytest.approx(ridge_effects(pairs), abs=1e-9)
    expected_counts = Counter(
        (day, zone) for day, *endpoints, _ in pairs for zone in endpoints
    )
    assert {(row.day, row.zone): row.pairs for row in actual} == expected_counts
