"""Test the physical plan properties that determine performance on large tables."""

import json
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from driftwatch import Workspace
from driftwatch.operators.alerts import (
    build_alerts,
    with_baseline_as_of,
    with_degraded_flag,
)
from driftwatch.operators.generic import filter_monitored_rows
from driftwatch.operators.joins import lookup_join, semi_join_large_table
from driftwatch.operators.samples import with_time
from driftwatch.plans import (
    alert_history,
    alert_runs,
    baselines,
    coverage,
    diagnosis,
    ingestion,
)
from driftwatch.plans.network import setting_comparison
from driftwatch.series import LATENCY
from driftwatch.sources.result_lines import parse_lines, valid_lines
from driftwatch.sources.schemas import INPUT_TABLES, SAMPLES
from driftwatch.streaming.alerts import triggered_alert_stream
from tests.compare import rows_of
from tests.rows import entry, sample, make_result_lines
from tests.sites import make_dataframe


@pytest.fixture
def space(spark, data_root, configure) -> Workspace:
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return Workspace(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_alert_run_pushes_down_kind_window_and_high_water_mark_filters(space, plan_of):
    plan = plan_of(
        alert_runs.find_new_alerts(
            space, alert_runs.get_high_water_marks(space, LATENCY)
        )
    )
    (scan,) = (line for line in plan.splitlines() if "raw_samples" in line)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    for predicate in (
        "EqualTo(test,ping)",
        "EqualTo(metric,Average Latency)",
        "GreaterThanOrEqual(timestamp",
        "LessThanOrEqual(timestamp",
        "GreaterThan(timestamp",
    ):
        assert predicate in pushed_filters
    assert "unit" not in read_schema
    assert "GreaterThanOrEqual(entry_date,2023-12-31)" in plan


def test_partitioned_inputs_support_pruning_and_appends(spark, site, plan_of):
    history = [sample(f"day {n}", 10.0 + n, f"2024-01-2{n}") for n in range(3)]
    raw_df = with_time(
        make_dataframe(spark, [*history, sample("stored", 90.0, "2024-01-30")], SAMPLES)
    )
    raw_df.drop("time").withColumnRenamed("day", "sample_day").write.parquet(
        str(site.data_dir / "raw_samples.parquet"), partitionBy="sample_day"
    )
    make_dataframe(spark, [entry()], INPUT_TABLES["historic_latency"]).write.parquet(
        str(site.data_dir / "historic_latency.parquet"), partitionBy="entry_date"
    )
    site.deliver(
        result_lines=make_result_lines("file", sample("imported", 90.0, "2024-01-30"))
    )
    site.run(ingestion.result_file_import)
    site.run(baselines.baseline_rollup)

    alerts_df = alert_runs.find_new_alerts(
        site.workspace(bootstrap=True), {LATENCY: None}
    )
    assert re.search(
        r"PartitionFilters: [^]]*sample_day#\d+ >= 2024-01-28", plan_of(alerts_df)
    )
    assert rows_of(alerts_df, "sample_uri", "hist_avg") == [
        ("imported", 11),
        ("stored", 11),
    ]
    assert rows_of(site.read("historic_latency"), F.day("entry_date")) == [28, 30]
    streamed_df = site.run(triggered_alert_stream, bootstrap=True)
    assert rows_of(streamed_df, "sample_uri") == ["imported", "stored"]


def test_degraded_flag_extracts_each_label_once_and_does_not_force_broadcast(
    space, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    flagged_df = with_degraded_flag(space.samples(), space.entries(), space.settings)
    plan = plan_of(flagged_df.filter("degraded").select("series"))
    assert plan.count(r"\|ip_type:") == 1
    assert not re.search("Broadcast|Cartesian|Window|Python|SinglePartition", plan)


def test_backfill_codegen_stays_below_jit_method_size_limit(space, capsys):
    with_baseline_df = with_baseline_as_of(
        space.samples(), space.entries(), space.settings
    )
    alerts_df = build_alerts(with_baseline_df, space.settings).distinct()
    alerts_df.collect()
    alerts_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_result_line_filters_do_not_reparse_json(space, plan_of):
    parsed_df = parse_lines(space.read("result_lines"))
    valid_df = space.samples(source=valid_lines(parsed_df))
    assert (
        plan_of(valid_df).count("from_json")
        == plan_of(parsed_df).count("from_json")
        > 0
    )


def test_noisiest_series_applies_window_group_limit_before_shuffle(space, plan_of):
    plan = plan_of(coverage.noisiest_series(space.spark, space.data_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_setting_comparison_does_not_broadcast_series_variants(plans_of_job, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plans = "".join(plans_of_job(setting_comparison))
    assert "SortMergeJoin" in plans
    assert "BroadcastHashJoin" not in plans


def test_aqe_splits_skewed_partition_after_aggregation_on_join_key(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "rand(1)"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").max("id"), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_imported_and_wide_sample_scans_use_partition_pruning(site, plan_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    site.deliver(
        raw_samples=[], result_lines=make_result_lines("file", sample("imported", 90.0))
    )
    site.run(ingestion.result_file_import)
    site.run(ingestion.wide_table_build)
    space = site.workspace(generic_table="built_wide_samples")
    window = space.settings.alert_window
    for df in (
        space.samples(window),
        filter_monitored_rows(space.wide_samples(), window),
    ):
        (scan,) = (
            line for line in plan_of(df).splitlines() if str(site.state_dir) in line
        )
        assert re.search(r"PartitionFilters: [^]]*sample_day#\d+ >= 2024-01-28", scan)


def test_semi_join_filters_large_table_before_shuffle(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "true",
        }
    )
    matched_df = semi_join_large_table(
        spark.range(200_000), spark.range(-500, 500), ["id"]
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(500))
    plan = matched_df._sc._jvm.PythonSQLUtils.explainString(
        matched_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = map(float, re.findall(r"rowCount=([\d.E+]+)", plan))
    assert 500 <= max(shuffle_row_counts) < 4000


@pytest.fixture
def plans_of_job(space, plan_of, configure, monkeypatch):
    """Capture the plan of every DataFrame a job writes or returns, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured_dfs = []

    def spy_on(write):
        def wrapper(writer, *args, **kwargs):
            captured_dfs.append(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )

    def run_and_explain(job) -> list[str]:
        captured_dfs.append(job(space.spark, space.data_dir))
        return [plan_of(df, "formatted") for df in captured_dfs]

    return run_and_explain


def shuffles_labels(plan: str) -> bool:
    return bool(re.search(r"\) Exchange\nInput[^\n]*\blabels#", plan))


def test_backfill_shuffles_labels_only_after_identifying_alerts(plans_of_job):
    label_shuffle_plans = [
        p for p in plans_of_job(alert_history.alert_backfill) if shuffles_labels(p)
    ]
    assert len(label_shuffle_plans) == 1
    assert re.search(r"Condition : .*Subquery", label_shuffle_plans[0])


def test_degradation_by_label_shuffles_label_strings_once(plans_of_job):
    plans = "".join(plans_of_job(diagnosis.degradation_by_label))
    assert plans.count("partial_first(labels") == 1
    assert not shuffles_labels(plans)


def test_episode_detection_does_not_shuffle_series_attributes_per_sample(
    space, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    episodes_df = diagnosis.degradation_episodes(space.spark, space.data_dir)

    def get_shuffle_schemas(node) -> list[str]:
        node_schemas = (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return node_schemas + [
            schema for child in children for schema in get_shuffle_schemas(child)
        ]

    schemas = get_shuffle_schemas(episodes_df._jdf.queryExecution().executedPlan())
    sample_schemas = [schema for schema in schemas if "sample_uri" in schema]
    assert sample_schemas
    assert not any("sending_zone" in schema for schema in sample_schemas)


def test_validation_scans_raw_samples_once(plans_of_job):
    plans = "".join(plans_of_job(ingestion.sample_validation))
    assert plans.count("raw_samples.parquet") == 1


def test_folder_ingestion_scans_raw_samples_once(space, plans_of_job, tmp_path):
    (tmp_path / "results.json").write_text(json.dumps(sample("new", 1.0)))
    plans = plans_of_job(
        lambda *_: ingestion.ingest_result_folder(space, str(tmp_path))
    )
    (lookup_plan,) = (plan for plan in plans if "raw_samples.parquet" in plan)
    assert lookup_plan.count("raw_samples.parquet") == 1
    assert "labels" not in lookup_plan
    (parse_plan,) = (plan for plan in plans if "from_json" in plan)
    assert "had_mark" in parse_plan


def test_repair_reads_only_changed_partition_when_archiving(plans_of_job):
    plans = plans_of_job(ingestion.sample_repair)
    (archive_plan,) = (
        plan for plan in plans if re.search(r"ReadSchema: .*\bwas:", plan)
    )
    assert re.search(r"PartitionFilters: \[[^]]*changed#", archive_plan)
    assert "".join(plans).count("raw_samples.parquet") == 1


def test_repair_rescans_full_output_only_for_returned_dataframe(plans_of_job):
    dedup_plan, archive_plan, result_plan = plans_of_job(ingestion.sample_repair)
    assert "raw_samples.parquet" in dedup_plan
    assert "Exchange" not in archive_plan + result_plan
    assert re.search(r"Location: .*/raw_samples/0+1\.replace\.", result_plan)
