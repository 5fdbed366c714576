"""Test model accuracy on held-out data and guard against data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftwatch.models.provisional import predict_levels
from driftwatch.plans import learning, learning_sql
from driftwatch.series import KINDS, THROUGHPUT
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.messy import generate_messy_tables
from tests.rows import alert, entry, to_epoch_seconds, to_datetime, packed, sample

WEEKS = [f"week{number}" for number in range(1, 7)]


@pytest.fixture
def examples(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            learning.alert_triage_model, learning_sql.ALERT_LABELS, id="triage"
        ),
        pytest.param(
            learning.provisional_baseline_model,
            learning_sql.SERIES_WITHOUT_BASELINE,
            id="levels",
        ),
        pytest.param(
            learning.series_forecast, learning_sql.NAIVE_FORECASTS, id="forecast"
        ),
        pytest.param(
            learning.series_behaviour_clusters,
            learning_sql.SERIES_SHAPES,
            id="clusters",
        ),
    ],
)
def test_rows_match_reference_sql_and_predictions_are_finite_on_messy_tables(
    spark, messy_dir, job, statement
):
    actual = job(spark, messy_dir).toArrow()
    expected = run_sql(statement, messy_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert np.isfinite(actual.drop_columns(expected.column_names).to_pandas()).all(
        axis=None
    )


def test_triage_model_meets_minimum_auc_on_test_split(spark, examples):
    scored_pdf = learning.alert_triage_model(spark, examples).toPandas()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    positive_scores, negative_scores = (
        test_pdf.score[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2 >= 0.75
    assert scored_pdf.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_triage_scores(site):
    site.deliver(**generate_messy_tables())
    original_df = site.run(learning.alert_triage_model)
    held_out = rows_of(original_df.where("data_split = 'test'"), "sample_uri", "label")
    assert held_out
    flipped_reviews = [
        {
            "review_id": -n,
            "sample_uri": uri,
            "reviewed_at": to_datetime(2e9),
            "is_real": 1 - label,
        }
        for n, (uri, label) in enumerate(held_out, 1)
    ]
    site.deliver(alert_reviews=flipped_reviews)
    assert_same_rows(
        site.run(learning.alert_triage_model).drop("label"), original_df.drop("label")
    )


def test_triage_scores_are_constant_with_single_class_labels(site):
    site.deliver(
        prior_alerts=[
            alert("reviewed", "2024-01-02"),
            alert("other", sample_value=900.0),
        ],
        alert_reviews=[
            {
                "review_id": 1,
                "sample_uri": "reviewed",
                "reviewed_at": to_datetime(2e9),
                "is_real": 1,
            }
        ],
    )
    assert rows_of(site.run(learning.alert_triage_model), "score") == [0.5, 0.5]


def test_provisional_baselines_approximate_observed_medians(spark, examples):
    baselines_pdf = learning.provisional_baseline_model(spark, examples).toPandas()
    baselines_pdf = baselines_pdf[
        (baselines_pdf.samples >= 5) & (baselines_pdf.observed_median > 0)
    ]
    assert len(baselines_pdf) >= 100
    assert (
        baselines_pdf.predicted_avg / baselines_pdf.observed_median - 1
    ).abs().median() <= 0.2


def test_unseen_series_falls_back_to_kind_baseline_when_available(site):
    unseen_labels = packed(
        sending_zone="new-new1-a", vm_1_machine_type="new", ip_type="new"
    )
    site.deliver(
        raw_samples=[
            sample("a", 5.0, labels=unseen_labels),
            sample("b", 5.0, kind=THROUGHPUT),
        ],
        historic_latency=[entry()],
        historic_throughput=[entry("2023-01-01", THROUGHPUT, hist_avg=0.0)],
    )
    predictions = dict(
        rows_of(site.run(learning.provisional_baseline_model), "test", "predicted_avg")
    )
    assert predictions == {"ping": pytest.approx(100), "iperf": None}


def test_forecast_beats_naive_median_and_meets_interval_coverage_and_width_targets(
    spark, examples
):
    forecast_pdf = (
        learning.series_forecast(spark, examples).where("value > 0").toPandas()
    )

    def median_relative_error(forecast: pd.Series) -> float:
        return (forecast / forecast_pdf.value - 1).abs().median()

    assert len(forecast_pdf) >= 5000
    assert median_relative_error(forecast_pdf.expected) <= 0.95 * median_relative_error(
        forecast_pdf.naive
    )
    assert forecast_pdf.expected.between(
        forecast_pdf.range_low, forecast_pdf.range_high
    ).all()
    assert (
        forecast_pdf.value.between(
            forecast_pdf.range_low, forecast_pdf.range_high
        ).mean()
        >= 0.8
    )
    assert (
        (forecast_pdf.range_high - forecast_pdf.range_low) / forecast_pdf.value
    ).median() <= 0.2


def test_forecast_follows_trend_without_target_leakage(site):
    history = [
        sample(f"day {day}", 100.0 + day, f"2024-01-{day}") for day in range(10, 28)
    ]
    site.deliver(raw_samples=[*history, sample("ahead", 1e6, "2024-01-30")])
    (initial_forecast,) = site.run(learning.series_forecast).collect()
    assert abs(initial_forecast.expected - 130) < abs(initial_forecast.naive - 130) / 2

    site.deliver(raw_samples=[sample("between", 1e9, "2024-01-28")])
    assert initial_forecast in site.run(learning.series_forecast).collect()


def test_clusters_are_compact_and_series_are_assigned_to_nearest_centroid(
    spark, examples
):
    clusters_pdf = learning.series_behaviour_clusters(spark, examples).toPandas()
    points = clusters_pdf[WEEKS].to_numpy()
    centroids = clusters_pdf.groupby("cluster_id")[WEEKS].mean()
    assigned_sq_dist = (
        (points - centroids.loc[clusters_pdf.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )

    assert set(centroids.index) <= set(range(6))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert assigned_sq_dist.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_run_violating_metric_correlation_is_multivariate_outlier(site):
    rng = np.random.default_rng(8)
    congestion = rng.normal(size=300).clip(-2.5, 2.5)
    runs = {
        f"run {n}": (x, -x + rng.normal(scale=0.1)) for n, x in enumerate(congestion)
    }
    runs |= {"congested": (2.5, -2.5), "odd": (2.0, 2.0), "broken": (9.0, 0.0)}
    labels = packed(vm_2_zone="elm-west1-b")
    start = to_epoch_seconds("2024-01-10")
    site.deliver(
        raw_samples=[
            sample(
                run + kind.name,
                100 + 5 * score,
                start,
                kind,
                run_uri=run,
                labels=labels,
            )
            for run, scores in runs.items()
            for kind, score in zip(KINDS, scores)
        ]
    )
    scored_df = site.run(learning.run_anomaly_scores)
    assert scored_df.count() == len(runs)
    assert rows_of(scored_df.where("odd_as_whole"), "run_uri") == ["odd"]
    assert rows_of(scored_df.where("breaks_single_limit"), "run_uri") == ["broken"]


def test_runtime_inconsistent_with_latency_is_multivariate_outlier(site):
    rng = np.random.default_rng(9)
    latency_scores = rng.normal(size=300).clip(-2.5, 2.5)
    runs = {
        f"run {n}": (x, x + rng.normal(scale=0.1)) for n, x in enumerate(latency_scores)
    }
    runs |= {"slow": (2.5, 2.5), "odd": (2.0, -2.0)}
    runtime_fields = {
        "test": "iperf",
        "metric": "End to End Runtime",
        "unit": "seconds",
    }
    site.deliver(
        raw_samples=[
            sample(f"{run} {len(overrides)}", 100 + 5 * score, run_uri=run, **overrides)
            for run, scores in runs.items()
            for overrides, score in zip(({}, runtime_fields), scores)
        ]
    )
    outliers_df = site.run(learning.run_anomaly_scores).where("odd_as_whole")
    assert rows_of(outliers_df, "run_uri") == ["odd"]


def test_anomaly_scores_cover_every_run_and_fall_back_to_regions_for_new_links(site):
    site.deliver(
        raw_samples=[
            *(sample(f"usual {n}", 100.0 + n) for n in range(9)),
            sample(
                "new",
                900.0,
                run_uri="new link",
                labels=packed(receiving_zone="elm-west1-z"),
            ),
            sample("failed", -1.0, run_uri="no value"),
            sample("disk", 1.0, run_uri="other test", test="fio"),
        ]
    )
    columns = ("samples", "coarse_samples", "unscored_samples", "breaks_single_limit")
    assert rows_of(site.run(learning.run_anomaly_scores), "run_uri", *columns) == [
        ("new link", 1, 1, 0, True),
        ("no value", 0, 0, 1, False),
        ("other test", 0, 0, 0, False),
        ("run", 9, 0, 0, False),
    ]


def test_forecast_learns_daily_seasonality_from_full_history(site):
    recent_samples = [
        sample(f"day {day}", 100.0, f"2024-01-{day} 06:00") for day in range(20, 28)
    ]
    old_samples = [
        sample(
            f"{day} {hour}",
            100 + 5 * np.cos(hour * np.pi / 12),
            f"2023-12-{day} {hour:02}:00",
        )
        for day in range(10, 20)
        for hour in range(24)
    ]
    site.deliver(
        raw_samples=[
            *recent_samples,
            *old_samples,
            sample("midnight", 1.0, "2024-01-29"),
        ]
    )
    assert site.run(learning.series_forecast).first().expected == pytest.approx(
        105, abs=1
    )


def test_provisional_baselines_stay_accurate_with_high_cardinality_features(spark):
    pairs_df = spark.range(300_000).selectExpr(
        "'latency' AS kind",
        "id % 2 AS machine",
        "exp(1 + hash(id div 2) / 2147483648) AS hist_avg",
        "struct('r' AS sending_region, 'r' AS receiving_region, string(id div 2) AS sending_zone,"
        " 'z' AS receiving_zone, string(id % 2) AS machine_type, 'internal' AS ip_type,"
        " '1' AS sending_thread_count) AS series",
    )
    predictions_df = predict_levels(
        pairs_df.where("machine = 1"), pairs_df.where("machine = 0")
    )
    # Each zone pair has a single training series, so regularisation shrinks its effect by a third.
    abs_log_error = F.abs(F.log("predicted_avg") - 1 - (F.log("hist_avg") - 1) * 2 / 3)
    assert predictions_df.agg(F.max(abs_log_error)).first()[0] < 0.01
