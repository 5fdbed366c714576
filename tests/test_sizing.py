"""Task counts scale with input table size without changing job results."""

from pathlib import Path

import pytest

from driftwatch import Workspace
from driftwatch.jobs import JOBS
from driftwatch.plans.ingestion import ingest_result_folder
from driftwatch.sizing import (
    SAMPLES,
    TASK_BYTES_OPTION,
    partition_sizing_scope,
    scale_shuffle_partitions,
)
from tests.compare import assert_same_rows, rows_of
from tests.rows import sample

PARTITIONS = "spark.sql.shuffle.partitions"
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("unchecked_sample_audit", "raw_samples"),
        ("baseline_backfill", "raw_samples"),
        ("threshold_sweep", "raw_samples"),
        ("degradation_episodes", "raw_samples"),
        ("zone_slowdown_attribution", "raw_samples"),
        ("suspect_runs", "raw_samples"),
        ("sample_repair", "raw_samples"),
        ("label_key_profile", "raw_samples"),
        ("provider_agreement", "raw_samples"),
        ("setting_comparison", "wide_samples"),
        ("label_pairs", "raw_samples"),
    ],
)
def test_large_tables_use_more_shuffle_partitions_than_session_default(
    spark, messy_dir, configure, job, table
):
    expected = JOBS[job](spark, messy_dir).toArrow()
    table_bytes = sum(
        file.stat().st_size for file in Path(messy_dir, f"{table}.parquet").iterdir()
    )
    configure(
        {
            TASK_BYTES_OPTION: table_bytes // 8,
            PARTITIONS: 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job)
    try:
        result_df = JOBS[job](spark, messy_dir)
        assert_same_rows(result_df, expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    stage_ids_per_job = [
        list(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job)
    ]
    post_shuffle_task_counts = [
        tracker.getStageInfo(max(ids)).numTasks
        for ids in stage_ids_per_job
        if len(ids) > 1
    ]
    assert min(post_shuffle_task_counts) >= 4
    assert spark.conf.get(PARTITIONS) == "2"


def test_sample_repair_stages_data_with_zstd_compression(site):
    site.deliver(raw_samples=[sample("in micros", 1000.0, unit="us")])
    (file,) = site.run(JOBS["sample_repair"]).inputFiles()
    assert file.endswith(".zstd.parquet")


@pytest.mark.parametrize(
    ("partitions", "merged_to"), [(4, "64m"), (400, "64m"), (400, "64k")]
)
def test_shuffle_scaling_increases_partitions_regardless_of_limiting_config(
    spark, configure, partitions, merged_to
):
    configure(
        {
            PARTITIONS: partitions,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": merged_to,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def count_partitions() -> int:
        return spark.range(0, 400_000, 1, 1).repartition("id").rdd.getNumPartitions()

    with scale_shuffle_partitions(spark, factor=2):
        scaled_count = count_partitions()
    assert scaled_count >= 1.5 * count_partitions()


def test_small_result_files_are_packed_into_few_tasks(spark, site, tmp_path, configure):
    configure({SCAN_BYTES: "8m", "spark.sql.files.minPartitionNum": 2})
    site.deliver(raw_samples=[])
    file_names = [f"{index:02}.json" for index in range(60)]
    (upload_dir := tmp_path / "uploads").mkdir()
    for name in file_names:
        (upload_dir / name).write_text(f"\n{name}\n")
    original_conf = spark.conf.getAll
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        lines_df = ingest_result_folder(site.workspace(), str(upload_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    spark_jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    assert (
        max(tracker.getStageInfo(max(job.stageIds)).numTasks for job in spark_jobs) <= 8
    )
    expected = [
        line for name in file_names for line in ((name, 1, ""), (name, 2, name))
    ]
    assert rows_of(lines_df, "file_path", "line_no", "body") == expected
    assert spark.conf.getAll == original_conf


def test_partition_sizing_includes_rows_written_by_jobs(spark, site, configure):
    site.deliver(raw_samples=[sample("delivered", 1.0)])
    configure({TASK_BYTES_OPTION: 100})
    workspace = site.workspace()
    with partition_sizing_scope(workspace, SAMPLES):
        initial_partitions = int(spark.conf.get(PARTITIONS))
    table = workspace.table("raw_samples")
    table.replace(table.read().selectExpr("*", "DATE '2024-01-29' AS sample_day"))
    with partition_sizing_scope(workspace, SAMPLES):
        assert int(spark.conf.get(PARTITIONS)) > initial_partitions > 8


def test_sizing_scope_keeps_finer_partitioning_and_restores_config_on_failure(
    spark, messy_dir, configure
):
    configure({TASK_BYTES_OPTION: "1KB", PARTITIONS: 100_000, SCAN_BYTES: "512b"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), partition_sizing_scope(
        Workspace(spark, messy_dir), SAMPLES
    ):
        assert spark.conf.get(PARTITIONS) == "100000"
        assert spark.conf.get(SCAN_BYTES).removesuffix("b") == "512"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
