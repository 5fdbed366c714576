"""DuckDB reference queries for the diagnosis jobs."""

from driftwatch.plans import shared_sql as sql

GRADED = f"{sql.SAMPLES_WITH_BASELINES}, graded AS (SELECT *, {sql.IS_DEGRADED} AS bad FROM judged)"

DEGRADATION_EPISODES = f"""
WITH {GRADED},
ordered AS (
    SELECT *, count(*) FILTER (NOT bad) OVER in_series AS healthy_before,
        lead(time) OVER in_series AS next_time
    FROM graded WINDOW in_series AS (PARTITION BY series ORDER BY time, sample_uri)
)
SELECT first(sample_uri ORDER BY time, sample_uri) AS first_sample_uri, {sql.SERIES},
    min(time) AS started_at, max(time) AS ended_at, count(*) AS samples,
    if(test = 'ping', max(value), min(value)) AS worst_value,
    if(count(next_time) = count(*), max(next_time), NULL) AS recovered_at
FROM ordered WHERE bad GROUP BY {sql.SERIES}, healthy_before HAVING count(*) >= 2
"""

ZONE_INCIDENTS = f"""
WITH {GRADED},
at_zones AS (
    SELECT sending_zone AS zone, * FROM graded UNION SELECT receiving_zone, * FROM graded
)
SELECT zone, time_bucket(INTERVAL 6 HOUR, time) AS slot_start,
    count(DISTINCT series) AS judged_series, count(DISTINCT series) FILTER (bad) AS degraded_series,
    count(*) FILTER (bad) AS degraded_samples
FROM at_zones GROUP BY zone, slot_start
HAVING degraded_series >= 3 AND 2 * degraded_series >= judged_series
"""

SUSPECT_RUNS = f"""
WITH {GRADED}
SELECT run_uri, count(*) AS samples, count(bad) AS judged, count(*) FILTER (bad) AS degraded,
    min(time) AS started_at, max(time) AS ended_at,
    count(bad) >= 4 AND 4 * degraded >= 3 * count(bad) AS suspect
FROM distinct_samples LEFT JOIN (SELECT sample_uri, bad FROM graded) USING (sample_uri)
GROUP BY run_uri
"""

DEGRADATION_BY_LABEL = f"""
WITH {GRADED},
carriers AS (SELECT sample_uri, day, bad, labels FROM graded), {sql.build_label_pairs_cte("carriers")},
days AS (
    SELECT day, count(*) AS day_judged, count(*) FILTER (bad) AS day_bad FROM graded GROUP BY day
),
counts AS (
    SELECT day, label_key, label_value, count(*) AS judged, count(*) FILTER (bad) AS degraded
    FROM pairs GROUP BY ALL
)
SELECT counts.*, (degraded / judged) / (day_bad / day_judged) AS lift
FROM counts JOIN days USING (day)
WHERE degraded >= 5 AND degraded * day_judged >= 2 * judged * day_bad
"""

ALERT_INCIDENT_GROUPS = f"""
WITH RECURSIVE visits AS (
    SELECT DISTINCT sample_uri, {sql.epoch_to_timestamp("sample_timestamp")} AS time,
        unnest([s_zone, r_zone]) AS zone
    FROM prior_alerts WHERE time IS NOT NULL
),
links AS (
    SELECT DISTINCT a.sample_uri, b.sample_uri AS other FROM visits a JOIN visits b
    ON a.zone = b.zone AND abs(epoch_us(a.time) - epoch_us(b.time)) <= 900000000
),
reached AS (
    SELECT sample_uri, sample_uri AS root FROM visits
    UNION
    SELECT other, root FROM reached JOIN links USING (sample_uri) WHERE root < other
),
members AS (SELECT sample_uri, min(root) AS incident_id FROM reached GROUP BY sample_uri),
incidents AS (
    SELECT incident_id, count(DISTINCT sample_uri) AS incident_alerts, min(time) AS incident_start,
        max(time) AS incident_end
    FROM members JOIN visits USING (sample_uri) GROUP BY incident_id
)
SELECT sample_uri, incidents.* FROM members JOIN incidents USING (incident_id)
"""

# Daily median log latency ratio per zone pair, used to fit the zone slowdown factors.
ZONE_PAIR_CHANGES = f"""
WITH {sql.SAMPLES_WITH_BASELINES}
SELECT day, sending_zone, receiving_zone, median(ln(value / m)) AS y FROM dated_samples
WHERE test = 'ping' AND day - entry_date <= 30 AND value > 0 AND m > 0
    AND sending_zone != receiving_zone
GROUP BY ALL
"""
