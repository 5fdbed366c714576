"""DuckDB reference queries for the historical alerting jobs."""

from driftwatch.plans import shared_sql as sql

ALERT_BACKFILL = f"""
WITH {sql.SAMPLES_WITH_BASELINES},
stored AS (SELECT DISTINCT sample_uri, test, metric, true AS found FROM prior_alerts)
SELECT {sql.ALERT_COLUMNS}, machine_type, ip_type, found IS NOT NULL AS already_stored
FROM judged LEFT JOIN stored USING (sample_uri, test, metric)
WHERE day <= DATE '2024-01-30' AND {sql.IS_ALERT}
"""

# Replay the runs sequentially; each advances the watermark to its latest alerted sample.
DAILY_RUN_REPLAY = f"""
WITH RECURSIVE {sql.SAMPLES}, {sql.BASELINE_ENTRIES},
sightings AS (SELECT *, day + unnest([0, 1, 2]) AS run_day FROM distinct_samples),
breaches AS (
    SELECT sample_uri, run_day, test, metric, timestamp AS sample_timestamp, value, entry_date
    FROM sightings d ASOF JOIN ten_day_entries e
        ON d.series = e.series AND d.run_day >= e.entry_date
    WHERE run_day - entry_date <= 30 AND {sql.IS_ALERT}
),
runs AS (
    SELECT unnest(['ping', 'iperf']) AS test, DATE '2023-12-31' AS run_day, 0::DOUBLE AS mark
    UNION ALL
    SELECT r.test, r.run_day + 1, coalesce(max(b.sample_timestamp), r.mark)
    FROM runs r LEFT JOIN breaches b
        ON b.test = r.test AND b.run_day = r.run_day AND b.sample_timestamp > r.mark
    WHERE r.run_day < DATE '2024-01-30'
    GROUP BY r.test, r.run_day, r.mark
)
SELECT breaches.* FROM breaches JOIN runs USING (test, run_day) WHERE sample_timestamp > mark
"""

THRESHOLD_SWEEP = f"""
WITH {sql.SAMPLES_WITH_BASELINES},
choices AS (
    SELECT *, unnest([1, 5, 10, 25]) AS pct
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS k FROM (SELECT unnest(['ping', 'iperf']) AS test))
)
SELECT test, k, pct, count(value) AS judged,
    count(*) FILTER (value > m + k * s AND value > m + pct / 100 * m) AS above,
    count(*) FILTER (value < m - k * s AND value > m - pct / 100 * m) AS small_dips,
    count(*) FILTER (value < m - k * s AND value < m - pct / 100 * m) AS drops
FROM choices LEFT JOIN judged USING (test)
GROUP BY ALL
"""

PREMATURE_ALERT_AUDIT = f"""
WITH {sql.SAMPLES_WITH_BASELINES},
premature AS (
    SELECT DISTINCT sample_uri, hist_entry_date FROM prior_alerts
    WHERE length(hist_entry_date) = 10
        AND try_cast(hist_entry_date AS DATE)::VARCHAR = hist_entry_date
        AND try_cast(hist_entry_date AS DATE) > ({sql.epoch_to_timestamp("sample_timestamp")})::DATE
)
SELECT sample_uri, hist_entry_date,
    CASE WHEN m IS NULL THEN 'unknown' WHEN {sql.IS_ALERT} THEN 'confirmed' ELSE 'withdrawn' END
        AS verdict,
    entry_date AS proper_entry_date
FROM premature LEFT JOIN judged USING (sample_uri)
"""
