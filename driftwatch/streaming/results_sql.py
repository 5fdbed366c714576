"""DuckDB reference queries for each stream's output table after all input is processed."""

from driftwatch.plans import shared_sql as sql
from driftwatch.plans.diagnosis_sql import GRADED
from driftwatch.plans.generic_runs_sql import build_history_ctes

TRIGGERED_ALERT_STREAM = f"""
WITH {sql.PENDING}
SELECT DISTINCT {sql.ALERT_COLUMNS} FROM breaches
"""

STREAM_ALERT_BURSTS = f"""
WITH timed AS (
    SELECT test, metric, s_zone, r_zone, sample_uri, {sql.finite("sample_value")} AS value,
        {sql.epoch_to_timestamp("sample_timestamp")} AS time
    FROM prior_alerts WHERE time IS NOT NULL
),
paused AS (
    SELECT *, time > lag(time) OVER (PARTITION BY test, metric, s_zone, r_zone ORDER BY time)
        + INTERVAL 6 HOUR AS opens
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY test, metric, s_zone, r_zone ORDER BY time)
        AS burst
    FROM paused
)
SELECT test, metric, s_zone, r_zone, min(time) AS started_at, max(time) AS ended_at,
    count(DISTINCT sample_uri) AS alerts, min(value) AS min_value, max(value) AS max_value
FROM numbered GROUP BY test, metric, s_zone, r_zone, burst
"""

STREAM_JOINT_DEGRADATION = f"""
WITH {GRADED}
SELECT sending_zone, receiving_zone, machine_type, ip_type, date_trunc('hour', time) AS hour_start,
    count(*) FILTER (test = 'ping') AS latency_samples,
    count(*) FILTER (test = 'iperf') AS throughput_samples,
    max(value) FILTER (test = 'ping') AS max_latency,
    min(value) FILTER (test = 'iperf') AS min_throughput
FROM graded WHERE bad GROUP BY ALL HAVING latency_samples > 0 AND throughput_samples > 0
"""

STREAM_GENERIC_ALERTS = f"""
WITH {build_history_ctes("series")}
SELECT {sql.WIDE_SERIES}, sample_uri, date_time, value, side, history_samples, m AS hist_avg,
    s AS std_dev
FROM judged WHERE {sql.IS_GENERIC_ALERT}
"""

STREAM_RESULT_IMPORT = f"""
WITH {sql.LINES}
SELECT sample_uri, run_uri, test, metric, value, unit, timestamp, labels, uploaded_at, copies
FROM first_lines
"""

STREAM_DAILY_SERIES_STATS = f"""
WITH {sql.LINES}, {sql.build_sample_ctes("valid_lines")}
SELECT {sql.SERIES}, day, count(timely) AS timely_lines, count(*) - count(timely) AS late_lines,
    avg(timely) AS avg_value, min(timely) AS min_value, max(timely) AS max_value
FROM (SELECT *, if(uploaded_at::DATE - day > 2, NULL, value) AS timely FROM usable)
GROUP BY {sql.SERIES}, day
"""

STREAM_SLIDING_BASELINES = f"""
WITH {sql.SAMPLES}
SELECT {sql.SERIES}, entry_date, count(*) AS samples, {sql.mean("value")} AS hist_avg,
    stddev_samp(value) AS std_dev
FROM (SELECT *, day + unnest(range(1, 11))::INT AS entry_date FROM distinct_samples)
GROUP BY {sql.SERIES}, entry_date
"""

STREAM_SERIES_STATUS = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES},
latest AS (
    FROM usable WHERE day <= DATE '2024-01-30'
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY time DESC, sample_uri DESC) = 1
)
SELECT {sql.SERIES}, sample_uri, time AS sample_time, value, CASE
    WHEN day < DATE '2024-01-28' THEN 'silent'
    WHEN m IS NULL THEN 'unjudged'
    WHEN {sql.IS_DEGRADED} THEN 'degraded'
    ELSE 'ok' END AS status
FROM latest LEFT JOIN baselines USING (series)
"""
