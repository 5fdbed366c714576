"""Streaming jobs that raise and aggregate alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions.kinds import is_latency
from driftwatch.functions.numbers import finite_or_null, is_finite
from driftwatch.functions.times import (
    SECONDS_PER_HOUR,
    epoch_pushdown_filter,
    slot_start,
    utc_day,
)
from driftwatch.operators.alerts import (
    added_columns,
    check_samples,
    is_after_kind_watermark,
    read_watermarks,
    with_alert_labels,
    with_degraded_flag,
)
from driftwatch.operators.incidents import LINK_COLUMNS, bursts, alerts_with_valid_time
from driftwatch.operators.joins import semi_join, lookup_join, anti_join
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources.scratch import stage
from driftwatch.streaming.runner import (
    read_table_stream,
    run_stream,
    run_stream_to_run_day,
)
from driftwatch.streaming.state import (
    KeyedTable,
    build_day_filter,
    deduplicate_across_batches,
    append_batch,
)
from driftwatch.workspace import Workspace

BURST_GAP_SECONDS = 6 * SECONDS_PER_HOUR
BURSTS = (
    "test string, metric string, s_zone string, r_zone string, started_at timestamp,"
    " ended_at timestamp, alerts bigint, min_value double, max_value double"
)

PATH_HOUR = ("sending_zone", "receiving_zone", "machine_type", "ip_type", "hour_start")
JOINT_DEGRADATIONS = (
    "sending_zone string, receiving_zone string, machine_type string, ip_type string,"
    " hour_start timestamp, latency_samples bigint, throughput_samples bigint,"
    " max_latency double, min_throughput double"
)


def triggered_alert_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store and log each alert once as sample files arrive; return the alerts added so far.

    Watermarks are read from the alert table's base data only. The checkpoint tracks progress from
    there, so an out-of-order sample is not dropped because a newer one has already alerted.
    Samples dated after the run day are deferred until the run day reaches their date.
    """
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.alert_store()
    watermarks = read_watermarks(store.table.read_origin())

    def read_new_alerts() -> DataFrame:
        is_new = is_after_kind_watermark(
            watermarks, settings.bootstrap, "sample_timestamp"
        )
        return store.table.read().filter(is_new & is_finite("sample_timestamp"))

    def process_batch(samples: DataFrame, tag: str) -> None:
        stored = read_new_alerts().filter(
            epoch_pushdown_filter("sample_timestamp", settings.alert_window)
        )
        samples = samples.filter(F.col("day") >= settings.alert_window.first)
        alerts = check_samples(
            samples, workspace.current_baselines(), settings, *added_columns(stored)
        )
        store.publish(anti_join(alerts.distinct(), stored, ["sample_uri"]), tag)

    if settings.enabled:
        date_range = DateRange(first=settings.alert_window.first)
        samples = workspace.samples(
            date_range, source=read_table_stream(workspace, "raw_samples")
        )
        pending = with_alert_labels(
            samples.filter(is_after_kind_watermark(watermarks, settings.bootstrap))
        )
        columns = (
            "sample_uri",
            "run_uri",
            "series",
            "day",
            "time",
            "timestamp",
            "value",
            "labels",
        )
        run_stream_to_run_day(
            workspace, "triggered", pending.select(*columns), process_batch
        )
    return read_new_alerts()


def stream_alert_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``alert_bursts`` by sessionizing each link's alerts with a six-hour maximum gap.

    The table has one row per burst. New alerts reopen the bursts they could extend or merge;
    earlier bursts are not recomputed.
    """
    workspace = Workspace(spark, data_dir, settings)
    members_table = workspace.table("burst_members", partition_by=["day"])
    keys = (*LINK_COLUMNS, "started_at")
    table = KeyedTable(workspace, "alert_bursts", BURSTS, keys, bucket_by=LINK_COLUMNS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        alerts = append_batch(members_table, batch_df.distinct(), tag)
        reopened = None
        if not table.is_new():
            earliest = alerts.groupBy(*LINK_COLUMNS).agg(F.min("time").alias("since"))
            should_reopen = F.expr(
                f"ended_at >= since - INTERVAL {BURST_GAP_SECONDS} SECONDS"
            )
            link_bursts = table.read(alerts.select(*LINK_COLUMNS))
            reopened = stage(
                lookup_join(link_bursts, earliest, LINK_COLUMNS).filter(should_reopen)
            )
            start_times = stage(
                earliest.union(reopened.select(*LINK_COLUMNS, "started_at"))
                .groupBy(*LINK_COLUMNS)
                .agg(F.min("since").alias("since"))
            )
            first_day = start_times.agg(utc_day(F.min("since"))).first()[0]
            recent = members_table.read().filter(F.col("day") >= F.lit(first_day))
            alerts = stage(
                lookup_join(recent, start_times, LINK_COLUMNS).filter("time >= since")
            )
        table.upsert(bursts(alerts, BURST_GAP_SECONDS), tag, instead_of=reopened)

    valid_alerts = alerts_with_valid_time(read_table_stream(workspace, "prior_alerts"))
    stream = valid_alerts.select(
        *LINK_COLUMNS, "day", "time", "sample_uri", finite_or_null("sample_value")
    )
    run_stream(workspace, "bursts", stream, process_batch)
    return table.read()


def stream_joint_degradation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain ``joint_degradations``: paths and hours where latency and throughput both degrade.

    Latency and throughput are matched by conditional aggregation per path and hour, because a
    sample-level join would fan out on high-volume paths.
    """
    workspace = Workspace(spark, data_dir, settings)
    degraded_table = workspace.table("degraded_samples", partition_by=["day"])
    table = KeyedTable(
        workspace,
        "joint_degradations",
        JOINT_DEGRADATIONS,
        PATH_HOUR,
        day=utc_day("hour_start"),
    )

    def process_batch(samples: DataFrame, tag: str) -> None:
        degraded = with_degraded_flag(samples, workspace.entries(), settings).filter(
            "degraded"
        )
        degraded = degraded.select(
            "sample_uri",
            "day",
            *(f"series.{name}" for name in PATH_HOUR[:-1]),
            slot_start("time", SECONDS_PER_HOUR).alias("hour_start"),
            is_latency().alias("latency"),
            "value",
        )
        new_samples = deduplicate_across_batches(degraded_table, degraded, tag)
        same_day_samples = degraded_table.read().filter(build_day_filter(new_samples))
        joint_degradations = (
            semi_join(same_day_samples, new_samples, PATH_HOUR)
            .groupBy(*PATH_HOUR)
            .agg(
                F.expr("count_if(latency) AS latency_samples"),
                F.expr("count_if(NOT latency) AS throughput_samples"),
                F.expr("max(if(latency, value, NULL)) AS max_latency"),
                F.expr("min(if(latency, NULL, value)) AS min_throughput"),
            )
            .filter("latency_samples > 0 AND throughput_samples > 0")
        )
        table.upsert(joint_degradations, tag)

    samples = workspace.samples(source=read_table_stream(workspace, "raw_samples"))
    stream = samples.select("sample_uri", "series", "day", "time", "value")
    run_stream(workspace, "joint", stream, process_batch)
    return table.read()
