"""DuckDB reference queries for the alert runs."""

from driftwatch.plans import shared_sql as sql

LATENCY_ALERT_RUN = f"""
WITH {sql.PENDING}
SELECT {sql.ALERT_COLUMNS} FROM breaches WHERE test = 'ping'
"""

THROUGHPUT_ALERT_RUN = f"""
WITH {sql.PENDING}
SELECT * EXCLUDE (labels) FROM (SELECT {sql.ALERT_COLUMNS} FROM breaches WHERE test = 'iperf')
"""

SCHEDULED_ALERT_RUN = f"""
WITH {sql.PENDING}
SELECT * FROM prior_alerts UNION ALL SELECT {sql.ALERT_COLUMNS} FROM breaches
"""

ALERT_RUN_RESTART = f"""
WITH {sql.PENDING}
SELECT DISTINCT sample_uri, test, metric, 1::BIGINT AS table_rows, 1::BIGINT AS log_entries
FROM breaches
"""

CONFIGURED_ALERT_RUN = f"""
WITH {sql.PENDING},
rules AS (
    SELECT rule_id, test, metric, machine_type AS only_machine, coalesce(threshhold, 3) AS k,
        coalesce({sql.finite("percentage_threshhold")}, 0.05) AS p,
        coalesce(hist_range_days, 10) AS hist_range_days
    FROM alert_rules WHERE function_on = 'True'
),
sided AS (
    SELECT *, CASE
        WHEN value > m + k * s AND value > m + p * m THEN 'above'
        WHEN test = 'iperf' AND value < m - k * s AND value > m - p * m THEN 'below' END AS side
    FROM pending JOIN rules USING (test, metric)
    JOIN current_entries USING (series, hist_range_days)
    WHERE only_machine IS NULL OR only_machine = machine_type
)
SELECT DISTINCT rule_id, sample_uri, side, value, entry_date,
    if(side = 'above', m + k * s, m - k * s) AS limit_value
FROM sided WHERE side IS NOT NULL
"""

MULTI_SOURCE_LATENCY_ALERTS = f"""
WITH combined AS (
    SELECT *, 'raw_samples' AS source FROM raw_samples
    UNION ALL BY NAME
    SELECT *, 'provider_samples' AS source FROM provider_samples
    ANTI JOIN raw_samples USING (sample_uri)
), {sql.build_sample_ctes("combined")}, {sql.BASELINE_ENTRIES}, {sql.MARKS}
SELECT {sql.ALERT_COLUMNS}, machine_type, ip_type, source, provider
FROM distinct_samples JOIN marks USING (test, metric) JOIN baselines USING (series)
WHERE test = 'ping' AND {sql.IN_WINDOW} AND timestamp > mark AND {sql.IS_SPIKE}
"""

ALERT_MERGE_NEW = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES}, {sql.MARKS},
unstored AS (FROM distinct_samples ANTI JOIN prior_alerts USING (sample_uri, test, metric))
SELECT {sql.ALERT_COLUMNS}, coalesce(timestamp <= mark, false) AS behind_mark
FROM unstored JOIN baselines USING (series) LEFT JOIN marks USING (test, metric)
WHERE {sql.IN_WINDOW} AND {sql.IS_ALERT}
"""

THROUGHPUT_DROP_ALERTS = f"""
WITH {sql.PENDING}
SELECT DISTINCT sample_uri, {sql.SERIES}, value, if({sql.IS_SPIKE}, 'above', 'below') AS side,
    m AS hist_avg, if({sql.IS_SPIKE}, m + 5 * s, m - 5 * s) AS limit_value,
    value / nullif(m, 0) AS ratio
FROM pending JOIN baselines USING (series)
WHERE test = 'iperf' AND ({sql.IS_SPIKE} OR {sql.IS_DEGRADED})
"""

REGION_FALLBACK_ALERTS = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES},
pooled AS (SELECT *, {sql.series_id(sql.REGION_SERIES)} AS regions FROM usable),
uncovered AS (
    SELECT DISTINCT * FROM pooled ANTI JOIN baselines USING (series) WHERE {sql.IN_WINDOW}
),
histories AS (
    SELECT u.sample_uri, {sql.mean("h.value")} AS m, stddev_samp(h.value) AS s
    FROM uncovered u JOIN pooled h ON h.regions = u.regions AND u.day - h.day BETWEEN 1 AND 10
    GROUP BY u.sample_uri
)
SELECT sample_uri, {sql.SERIES}, value, if({sql.IS_SPIKE}, 'above', 'below') AS side, m AS hist_avg,
    s AS std_dev
FROM uncovered JOIN histories USING (sample_uri) WHERE {sql.IS_ALERT}
"""

ALERT_RUN_PREVIEW = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES}, {sql.MARKS}
SELECT sample_uri, {sql.SERIES}, time AS sample_time, value, entry_date,
    m + {sql.K} * s AS upper_bound, m - {sql.K} * s AS lower_bound,
    m + 0.05 * m AS upper_bound_percentage, m - 0.05 * m AS lower_bound_percentage, CASE
    WHEN mark IS NULL OR timestamp <= mark THEN 'behind_mark'
    WHEN m IS NULL OR s IS NULL THEN 'no_baseline'
    WHEN {sql.IS_ALERT} THEN 'alert'
    ELSE 'passed' END AS outcome
FROM distinct_samples LEFT JOIN marks USING (test, metric)
LEFT JOIN (FROM current_entries WHERE hist_range_days = 10) USING (series)
WHERE {sql.IN_WINDOW}
"""
