"""Maintenance and reporting jobs for the alert tables and the alert log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.json_values import extract_typed_fields
from driftwatch.functions.labels import label
from driftwatch.functions.numbers import finite_or_null
from driftwatch.functions.times import utc_day
from driftwatch.operators.alerts import ADDED_COLUMNS
from driftwatch.operators.groups import with_row_number
from driftwatch.operators.incidents import alerts_with_valid_time
from driftwatch.operators.joins import lookup_join, anti_join, semi_join_large_table
from driftwatch.operators.samples import PATH_LABELS, deduplicate_samples
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources import schemas
from driftwatch.sources.alert_log import ALERT_KEY, BATCH_SIZE, log_entry, parse_log
from driftwatch.sources.scratch import stage
from driftwatch.sources.tables import StoredTable
from driftwatch.workspace import Workspace


def alert_table_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the alert table in place by key, and return its rows with a ``copies`` count.

    Keeps the earliest alert, the one with the oldest baseline. Ties are broken by the remaining
    columns in ascending order, so the result does not depend on file order. Nulls and non-finite
    numbers sort last.
    """
    table = Workspace(spark, data_dir, settings).table("prior_alerts")
    alerts = table.read()
    non_key_columns = [name for name in alerts.columns if name not in ALERT_KEY]
    double_columns = [
        name for name, data_type in alerts.dtypes if data_type == "double"
    ]
    tiebreakers = [
        finite_or_null(name) if name in double_columns else name
        for name in non_key_columns
    ]
    # Structs sort nulls first, so prefix each field with an is-null flag to sort them last.
    sort_key = F.struct(
        *(
            F.struct(F.isnull(field), field)
            for field in ("hist_entry_date", *tiebreakers, *double_columns)
        )
    )
    deduplicated = stage(
        alerts.groupBy(*ALERT_KEY)
        .agg(
            F.min_by(F.struct(*non_key_columns), sort_key).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select("*", "kept.*")
        .select(*alerts.columns, "copies")
    )
    table.replace(deduplicated.drop("copies"))
    return deduplicated


def alert_table_add_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite the alert table with backfilled machine type and IP type columns.

    Values come from the alerted sample, falling back to the alert's own labels if the sample is
    missing. ``filled_from`` records the source.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.table("prior_alerts")
    alerts = table.read().drop(*ADDED_COLUMNS, "filled_from")
    label_values = F.struct(
        *(label(PATH_LABELS[name]).alias(name) for name in ADDED_COLUMNS)
    )

    alerted_samples = semi_join_large_table(
        workspace.read("raw_samples"), alerts, ["sample_uri"]
    )
    samples = deduplicate_samples(alerted_samples, label_values.alias("of_sample"))
    filled_from = (
        F.when(F.isnotnull("of_sample"), "sample")
        .when(F.isnotnull("labels"), "alert")
        .otherwise("none")
    )
    enriched_alerts = (
        lookup_join(alerts, samples, ["sample_uri"], "left")
        .withColumn("added", F.coalesce("of_sample", label_values))
        .select(*alerts.columns, "added.*", filled_from.alias("filled_from"))
    )
    return table.replace(enriched_alerts)


def alert_log_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export all stored alerts as JSON lines to ``exported_alert_log``, and read them back.

    Alerts are assigned to batches of 100 per test and metric, oldest first. Each line includes
    its ``batch_no``, since one file per batch would turn a large table into millions of files.
    """
    workspace = Workspace(spark, data_dir, settings)
    alerts = workspace.read("prior_alerts").withColumn(
        "sample_timestamp", finite_or_null("sample_timestamp")
    )
    sort_order = [F.asc_nulls_last("sample_timestamp"), "sample_uri"]
    batched = (
        with_row_number(alerts, ["test", "metric"], sort_order, "position")
        .withColumn("batch_no", F.expr(f"(position - 1) div {BATCH_SIZE} + 1"))
        .drop("position")
    )
    log_table = StoredTable(
        spark, workspace.state_path("exported_alert_log"), file_format="text"
    )
    json_lines = log_table.replace(batched.select(log_entry(batched, "batch_no")))

    entry_schema = (
        f"message string, batch_no bigint, labels struct<{alerts.schema.toDDL()}>"
    )
    return json_lines.select(F.from_json("value", entry_schema).alias("entry")).select(
        "entry.batch_no",
        "entry.message",
        *(
            f"entry.labels.{name}"
            for name in ("test", "metric", "sample_uri", "sample_timestamp")
        ),
    )


def alert_log_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the alert table with the log by comparing row counts per alert key.

    The log is the union of ``alert_log`` and the entries written by later alert runs. Entries
    whose payload is not a JSON object are written to ``quarantined_log_entries``.
    """
    workspace = Workspace(spark, data_dir, settings)
    run_log = workspace.alert_store().read_log()
    full_log = workspace.read("alert_log").unionByName(
        run_log, allowMissingColumns=True
    )
    entries = stage(
        parse_log(full_log).withColumn(
            "payload", F.expr("if(malformed, payload, NULL)")
        )
    )
    malformed = entries.filter("malformed").select("entry_id", "logged_at", "payload")
    workspace.table("quarantined_log_entries").replace(malformed)

    stored_alerts = workspace.read("prior_alerts").select(
        *ALERT_KEY, F.lit(True).alias("stored")
    )
    logged_alerts = entries.filter("is_alert").select(
        *ALERT_KEY, "logged_at", F.lit(False).alias("stored")
    )
    status = (
        F.when(F.expr("log_entries = 0"), "table_only")
        .when(F.expr("table_rows = 0"), "log_only")
        .when(F.expr("table_rows = log_entries"), "matched")
        .otherwise("count_differs")
    )
    return (
        stored_alerts.unionByName(logged_alerts, allowMissingColumns=True)
        .groupBy(*ALERT_KEY)
        .agg(
            F.expr("count_if(stored) AS table_rows"),
            F.expr("count_if(NOT stored) AS log_entries"),
            F.min("logged_at").alias("first_logged_at"),
        )
        .withColumn("status", status)
    )


def alert_log_restore(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repair the alert table and log after failed writes, and return the full table.

    Alerts missing from the table are restored from their earliest log entry, recorded in
    ``restored_from``. Alerts missing from the log are appended to ``alert_log``. Entries whose
    payload is not a JSON object are written to ``quarantined_log_entries``. The job is idempotent.
    """
    workspace = Workspace(spark, data_dir, settings)
    store = workspace.alert_store()
    log_table = workspace.table("alert_log")
    store.log_pending()
    entries = stage(
        parse_log(
            log_table.read().unionByName(store.read_log(), allowMissingColumns=True)
        )
    )
    malformed = entries.filter("malformed").select("entry_id", "logged_at", "payload")
    workspace.table("quarantined_log_entries").replace(malformed)

    stored_alerts = store.table.read()
    logged_alerts = entries.filter("is_alert")
    restored_alerts = (
        lookup_join(
            logged_alerts,
            stored_alerts.select(*ALERT_KEY).distinct(),
            ALERT_KEY,
            "left_anti",
        )
        .groupBy(*ALERT_KEY)
        .agg(F.min(F.struct("logged_at", "entry_id", "payload")).alias("first"))
        .select(
            extract_typed_fields("first.payload", "labels", schemas.ALERTS),
            F.col("first.entry_id").alias("restored_from"),
        )
    )
    store.table.append_if_any(restored_alerts, widen=True)

    unlogged_alerts = stage(
        anti_join(
            stored_alerts.dropDuplicates(list(ALERT_KEY)), logged_alerts, ALERT_KEY
        )
    )
    max_entry_id = entries.agg(F.max("entry_id")).first()[0] or 0
    new_entries = log_table.append_if_any(
        with_row_number(
            unlogged_alerts.withColumn("log", F.lit(0)), ["log"], ALERT_KEY, "number"
        ).select(
            (max_entry_id + F.col("number")).alias("entry_id"),
            F.current_timestamp().alias("logged_at"),
            log_entry(unlogged_alerts).alias("payload"),
        )
    )

    repaired_alerts = store.table.read().unionByName(
        restored_alerts.limit(0), allowMissingColumns=True
    )
    repaired_log = logged_alerts.unionByName(parse_log(new_entries).filter("is_alert"))
    combined_keys = (
        repaired_alerts.select(*ALERT_KEY)
        .distinct()
        .union(repaired_log.select(*ALERT_KEY).distinct())
    )
    if (
        unmatched_count := combined_keys.groupBy(*ALERT_KEY)
        .count()
        .filter("count = 1")
        .count()
    ):
        raise RuntimeError(
            f"{unmatched_count} alerts are still in only one of table and log"
        )
    return repaired_alerts


def alert_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the alerts in both alert tables by day and region pair, with subtotals."""
    workspace = Workspace(spark, data_dir, settings)
    standard_alerts = alerts_with_valid_time(workspace.read("prior_alerts")).selectExpr(
        "'prior_alerts' AS source",
        "day",
        "s_reg AS sending_region",
        "r_reg AS receiving_region",
        "sample_uri",
        "run_uri",
    )
    generic_alerts = (
        workspace.read("prior_generic_alerts")
        .withColumns(
            {"source": F.lit("prior_generic_alerts"), "day": utc_day("sample_date")}
        )
        .select(standard_alerts.columns)
    )
    group_keys = ["source", "day", "sending_region", "receiving_region"]
    level = (
        F.when(F.grouping("day") == 1, "source")
        .when(F.grouping("sending_region") == 1, "day")
        .otherwise("region_pair")
    )
    return (
        standard_alerts.unionByName(generic_alerts)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            F.count_distinct("sample_uri").alias("alerts"),
            F.count_distinct("run_uri").alias("runs"),
            F.count("*").alias("stored_rows"),
        )
        .select("level", *group_keys, "alerts", "runs", "stored_rows")
    )
