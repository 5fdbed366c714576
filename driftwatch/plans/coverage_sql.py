"""DuckDB reference queries for the coverage jobs."""

from driftwatch.plans import shared_sql as sql

HIGH_WATER_MARKS = f"""
WITH {sql.SAMPLES}, {sql.MARKS}
SELECT test, metric, mark,
    count(DISTINCT sample_uri) FILTER ({sql.IN_WINDOW}) AS window_samples,
    count(DISTINCT sample_uri) FILTER ({sql.IN_WINDOW} AND timestamp > mark) AS pending_samples,
    window_samples - pending_samples AS skipped_samples
FROM labelled FULL JOIN marks USING (test, metric) GROUP BY test, metric, mark
"""

UNCHECKED_SAMPLE_AUDIT = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES},
measured AS (SELECT DISTINCT * FROM labelled WHERE {sql.IS_LATENCY} OR {sql.IS_THROUGHPUT}),
explained AS (
    SELECT day, test, metric, run_uri, CASE
        WHEN sample_uri NOT IN (SELECT sample_uri FROM usable) THEN 'unusable'
        WHEN d.series NOT IN (SELECT series FROM ten_day_entries) THEN 'no_baseline'
        WHEN entry_date IS NULL THEN 'baseline_too_young'
        WHEN day - entry_date > 30 THEN 'baseline_expired'
        WHEN m IS NULL OR s IS NULL THEN 'baseline_incomplete'
        ELSE 'judged' END AS status
    FROM measured d ASOF LEFT JOIN ten_day_entries e
        ON d.series = e.series AND d.day >= e.entry_date
)
SELECT day, test, metric, status, count(*) AS samples, count(DISTINCT run_uri) AS runs
FROM explained GROUP BY ALL
"""

SILENT_SERIES = f"""
WITH {sql.SAMPLES},
active AS (
    SELECT *, lead(day) OVER (PARTITION BY {sql.SERIES} ORDER BY day) - day - 1 AS gap
    FROM (SELECT DISTINCT {sql.SERIES}, day FROM usable WHERE day <= DATE '2024-01-30')
)
SELECT {sql.SERIES}, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS active_days,
    coalesce(max(gap), 0)::INT AS longest_gap_days,
    (DATE '2024-01-30' - max(day))::INT AS silent_days, max(day) < DATE '2024-01-28' AS silent
FROM active GROUP BY {sql.SERIES}
"""

NOISIEST_SERIES = f"""
WITH {sql.SAMPLES},
varied AS (
    SELECT {sql.SERIES}, count(*) AS samples, avg(value) AS hist_avg,
        stddev_samp(value) / avg(value) AS variation
    FROM distinct_samples
    WHERE day BETWEEN DATE '2023-12-31' AND DATE '2024-01-29' AND value > 0
        AND unit = if(test = 'ping', 'ms', 'Mbits/sec')
    GROUP BY {sql.SERIES} HAVING count(*) >= 10
)
SELECT {sql.SERIES},
    row_number() OVER (PARTITION BY test, sending_region ORDER BY variation DESC, {sql.SERIES})::INT
        AS noise_rank,
    samples, hist_avg, variation
FROM varied QUALIFY noise_rank <= 10
"""

# Exact distinct counts that approx_fleet_coverage estimates.
EXACT_FLEET_COVERAGE = f"""
WITH {sql.SAMPLES},
seen AS (
    SELECT day, test, run_uri, unnest(range(10))::INT AS age,
        sending_zone || '|' || receiving_zone || '|' || machine_type || '|' || ip_type AS path
    FROM labelled WHERE time IS NOT NULL
)
SELECT day + age AS day, test, count(*) FILTER (age = 0) AS sample_rows,
    count(DISTINCT run_uri) FILTER (age = 0) AS runs,
    count(DISTINCT path) FILTER (age = 0) AS paths,
    count(DISTINCT run_uri) AS runs_10d, count(DISTINCT path) AS paths_10d
FROM seen GROUP BY day + age, test HAVING sample_rows > 0
"""
