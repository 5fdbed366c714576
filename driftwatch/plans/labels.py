"""Jobs that extract and profile the labels on raw samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.labels import label, extract_region
from driftwatch.functions.times import epoch_to_timestamp
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.samples import explode_labels, deduplicate_samples, with_path
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES, auto_partition, partition_sizing_scope
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace


def label_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the time, zones, regions, machine type, IP type and thread count of each raw row."""
    extra_columns = {
        "vm1_zone": label("vm_1_zone"),
        "vm2_zone": label("vm_2_zone"),
        "sending_thread_count": label("sending_thread_count"),
    }
    return with_path(
        Workspace(spark, data_dir, settings).read("raw_samples"), extra_columns
    ).select(
        "sample_uri",
        epoch_to_timestamp("timestamp").alias("sample_time"),
        "vm1_zone",
        "vm2_zone",
        "sending_zone",
        "receiving_zone",
        extract_region("vm_1_zone", F.col("vm1_zone")).alias("vm1_region"),
        extract_region("vm_2_zone", F.col("vm2_zone")).alias("vm2_region"),
        "sending_region",
        "receiving_region",
        "machine_type",
        "ip_type",
        "sending_thread_count",
    )


def label_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each sample's labels into key-value rows so that any label can be queried."""
    workspace = Workspace(spark, data_dir, settings)
    with partition_sizing_scope(workspace, SAMPLES) as is_large:
        samples = deduplicate_samples(workspace.read("raw_samples"), "labels")
        # Explode after staging: it buffers nothing in memory and multiplies the row count.
        return explode_labels(
            stage(samples, compression="zstd") if is_large else samples
        )


@auto_partition(SAMPLES)
def label_key_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each test's label keys to help detect missing, empty or changed labels."""
    raw_samples = Workspace(spark, data_dir, settings).read("raw_samples")
    value_counts = (
        explode_labels(
            deduplicate_samples(raw_samples, "test", "labels"), with_null_key=True
        )
        .groupBy("test", "label_key", "label_value")
        .count()
    )
    key_stats = stage(
        value_counts.groupBy("test", "label_key").agg(
            F.sum("count").alias("samples"),
            F.expr("sum(if(label_value = '', count, 0)) AS empty_values"),
            F.count("*").alias("distinct_values"),
            F.expr("min(struct(-count AS rarity, label_value)) AS top"),
        )
    )
    test_totals = key_stats.filter("label_key IS NULL").selectExpr(
        "test", "samples AS all_samples"
    )
    return lookup_join(
        key_stats.filter("label_key IS NOT NULL"), test_totals, ["test"]
    ).selectExpr(
        "test",
        "label_key",
        "samples",
        "samples / all_samples AS share",
        "empty_values",
        "distinct_values",
        "top.label_value AS top_value",
        "-top.rarity AS top_value_samples",
    )
