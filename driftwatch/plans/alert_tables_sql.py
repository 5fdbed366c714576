"""DuckDB reference queries for the alert table and alert log jobs."""

from driftwatch.plans import shared_sql as sql
from driftwatch.sources.schemas import ALERTS

ALERT_TABLE_DEDUP = f"""
SELECT *, count(*) OVER same_sample AS copies FROM prior_alerts
WINDOW same_sample AS (PARTITION BY sample_uri, test, metric)
QUALIFY row_number() OVER (
    same_sample ORDER BY hist_entry_date, s_reg, r_reg, s_zone, r_zone,
        {sql.finite("hist_avg")}, {sql.finite("threshhold")}, {sql.finite("sample_value")}, alert,
        sample_date, {sql.finite("std_dev")}, alert_condition, run_uri,
        {sql.finite("sample_timestamp")}, labels,
        hist_avg, threshhold, sample_value, std_dev, sample_timestamp) = 1
"""

ALERT_TABLE_ADD_COLUMNS = f"""
WITH sourced AS (
    SELECT a.*, if(s.sample_uri IS NULL, a.labels, s.labels) AS source_labels, CASE
        WHEN s.sample_uri IS NOT NULL THEN 'sample'
        WHEN a.labels IS NOT NULL THEN 'alert'
        ELSE 'none' END AS origin
    FROM prior_alerts a LEFT JOIN (SELECT DISTINCT sample_uri, labels FROM raw_samples) s
        ON s.sample_uri = a.sample_uri
)
SELECT * EXCLUDE (source_labels, origin),
    {sql.label("vm_1_machine_type", "source_labels")} AS machine_type,
    {sql.label("ip_type", "source_labels")} AS ip_type, origin AS filled_from
FROM sourced
"""

ALERT_LOG_EXPORT = f"""
WITH alerts AS (
    SELECT test, metric, sample_uri, {sql.finite("sample_timestamp")} AS sample_timestamp
    FROM prior_alerts
)
SELECT (row_number() OVER (PARTITION BY test, metric ORDER BY sample_timestamp, sample_uri) + 99)
    // 100 AS batch_no, 'Benchmark Alert' AS message, *
FROM alerts
"""

ALERT_LOG_RECONCILE = f"""
WITH logged AS (
    SELECT doc ->> '$.labels.sample_uri' AS sample_uri, doc ->> '$.labels.test' AS test,
        doc ->> '$.labels.metric' AS metric, count(*) AS entries,
        {sql.utc("min(logged_at)")} AS first_logged_at
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM alert_log)
    WHERE (doc ->> 'message') = 'Benchmark Alert'
        AND json_type(doc, '$.labels.sample_uri') = 'VARCHAR'
        AND json_type(doc, '$.labels.test') = 'VARCHAR'
        AND json_type(doc, '$.labels.metric') = 'VARCHAR'
    GROUP BY ALL
),
stored AS (SELECT sample_uri, test, metric, count(*) AS copies FROM prior_alerts GROUP BY ALL)
SELECT sample_uri, test, metric, coalesce(copies, 0) AS table_rows,
    coalesce(entries, 0) AS log_entries, first_logged_at, CASE
        WHEN entries IS NULL THEN 'table_only'
        WHEN copies IS NULL THEN 'log_only'
        WHEN copies = entries THEN 'matched'
        ELSE 'count_differs' END AS status
FROM stored FULL JOIN logged USING (sample_uri, test, metric)
"""

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "double": "'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
}
_TYPED_LABELS = ", ".join(
    f"if(json_type(doc, '$.labels.{name}') IN ({_JSON_TYPES[data_type]}),"
    f" try_cast(doc ->> '$.labels.{name}' AS {data_type}), NULL) AS {name}"
    for name, data_type in map(str.split, ALERTS.split(","))
)

ALERT_LOG_RESTORE = f"""
WITH logged AS (
    SELECT {_TYPED_LABELS}, entry_id, logged_at
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc FROM alert_log)
    WHERE (doc ->> 'message') = 'Benchmark Alert'
)
SELECT *, NULL::BIGINT AS restored_from FROM prior_alerts
UNION ALL
SELECT * EXCLUDE (logged_at) FROM logged ANTI JOIN prior_alerts USING (sample_uri, test, metric)
WHERE sample_uri IS NOT NULL AND test IS NOT NULL AND metric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_uri, test, metric ORDER BY logged_at, entry_id) = 1
"""

_COUNTS = (
    "count(DISTINCT sample_uri) AS alerts, count(DISTINCT run_uri) AS runs, count(*)"
)

ALERT_SUMMARY = f"""
WITH combined AS (
    SELECT 'prior_alerts' AS source, ({sql.epoch_to_timestamp("sample_timestamp")})::DATE AS day,
        s_reg AS sending_region, r_reg AS receiving_region, sample_uri, run_uri
    FROM prior_alerts WHERE day IS NOT NULL
    UNION ALL
    SELECT 'prior_generic_alerts', {sql.utc("sample_date")}::DATE, sending_region,
        receiving_region, sample_uri, run_uri
    FROM prior_generic_alerts
)
SELECT 'region_pair' AS level, source, day, sending_region, receiving_region,
    {_COUNTS} AS stored_rows
FROM combined GROUP BY source, day, sending_region, receiving_region
UNION ALL SELECT 'day', source, day, NULL, NULL, {_COUNTS} FROM combined GROUP BY source, day
UNION ALL SELECT 'source', source, NULL, NULL, NULL, {_COUNTS} FROM combined GROUP BY source
"""
