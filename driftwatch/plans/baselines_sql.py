"""DuckDB reference queries for the baseline jobs."""

from driftwatch.plans import shared_sql as sql

_STATISTICS = f"{sql.mean('value')} AS hist_avg, stddev_samp(value) AS std_dev"

BASELINE_ROLLUP = f"""
WITH {sql.SAMPLES}
SELECT {sql.SERIES}, DATE '2024-01-30' AS entry_date, 10::BIGINT AS hist_range_days, {_STATISTICS}
FROM usable WHERE day BETWEEN DATE '2024-01-20' AND DATE '2024-01-29'
GROUP BY {sql.SERIES}
"""

REGION_BASELINE_ROLLUP = f"""
WITH {sql.SAMPLES}
SELECT {sql.REGION_SERIES}, DATE '2024-01-30' AS entry_date, 10::BIGINT AS hist_range_days,
    {_STATISTICS}
FROM usable WHERE day BETWEEN DATE '2024-01-20' AND DATE '2024-01-29'
GROUP BY {sql.REGION_SERIES}
"""

BASELINE_BACKFILL = f"""
WITH {sql.SAMPLES},
fed AS (
    SELECT *, day + unnest(range(1, hist_range_days + 1))::INT AS entry_date
    FROM (SELECT {sql.SERIES}, day, value, unnest([10, 30])::BIGINT AS hist_range_days FROM usable)
)
SELECT {sql.SERIES}, entry_date, hist_range_days, count(*) AS samples, {_STATISTICS}
FROM fed WHERE entry_date BETWEEN DATE '2023-12-21' AND DATE '2024-01-30'
GROUP BY {sql.SERIES}, entry_date, hist_range_days
"""

BASELINE_REFRESH_MERGE = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES},
fresh AS (
    SELECT series, {sql.SERIES}, entry_date, 10::BIGINT AS hist_range_days, {_STATISTICS}
    FROM (SELECT *, DATE '2024-01-28' + unnest([0, 1, 2]) AS entry_date FROM usable)
    WHERE test = 'iperf' AND entry_date - day BETWEEN 1 AND 10
    GROUP BY series, {sql.SERIES}, entry_date
)
SELECT * EXCLUDE (series), true AS refreshed FROM fresh
UNION ALL
SELECT {sql.SERIES}, entry_date, hist_range_days, m, s, false
FROM stored_entries ANTI JOIN fresh USING (series, entry_date, hist_range_days)
WHERE source = 'historic_throughput'
"""

BASELINE_TABLE_COMPACTION = f"""
WITH {sql.BASELINE_ENTRIES}
SELECT source, {sql.SERIES}, hist_range_days, entry_date, m AS hist_avg, s AS std_dev,
    count(*) OVER same_key AS copies
FROM stored_entries WHERE entry_date >= DATE '2023-12-31'
WINDOW same_key AS (PARTITION BY source, series, hist_range_days, entry_date)
QUALIFY row_number() OVER (same_key ORDER BY m DESC NULLS LAST, s DESC NULLS LAST) = 1
"""

CURRENT_CONTROL_LIMITS = f"""
WITH {sql.BASELINE_ENTRIES}
SELECT source, {sql.SERIES}, entry_date, m AS hist_avg, s AS std_dev,
    m + if(source = 'historic_latency', 4, 5) * s AS upper_bound,
    m - if(source = 'historic_latency', 4, 5) * s AS lower_bound,
    m + 0.05 * m AS upper_bound_percentage, m - 0.05 * m AS lower_bound_percentage
FROM stored_entries WHERE hist_range_days = 10 AND entry_date >= DATE '2023-12-31'
QUALIFY row_number() OVER (
    PARTITION BY source, series ORDER BY entry_date DESC, m DESC NULLS LAST, s DESC NULLS LAST) = 1
"""

BASELINE_AUDIT = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES},
stored AS (
    SELECT series, {sql.SERIES}, entry_date, max(m) AS stored_avg
    FROM entries WHERE hist_range_days = 10 AND {sql.IS_COMPLETE} GROUP BY ALL
),
compared AS (
    SELECT {sql.SERIES}, entry_date, stored_avg, count(value) AS samples,
        {sql.mean("value")} AS fresh_avg
    FROM stored e LEFT JOIN (SELECT series, day, value FROM usable) u
        ON u.series = e.series AND entry_date - day BETWEEN 1 AND 10
    GROUP BY {sql.SERIES}, entry_date, stored_avg
)
SELECT *, CASE
    WHEN samples = 0 THEN 'no_samples'
    WHEN stored_avg IS NULL THEN 'no_value'
    WHEN abs(stored_avg - fresh_avg) > 0.05 * abs(fresh_avg) THEN 'off'
    ELSE 'ok' END AS status
FROM compared
"""

SIGMA_CLIPPED_BASELINE = f"""
WITH RECURSIVE {sql.SAMPLES},
passes AS (
    SELECT {sql.SERIES}, count(*) AS samples, 0 AS rounds, list(value) AS remaining
    FROM distinct_samples WHERE day BETWEEN DATE '2023-12-31' AND DATE '2024-01-29'
    GROUP BY {sql.SERIES}
    UNION ALL
    SELECT {sql.SERIES}, samples, rounds + 1, inside
    FROM (
        SELECT *, [v FOR v IN remaining IF abs(v - m) <= 3 * s] AS inside
        FROM (SELECT *, list_avg(remaining) AS m, list_stddev_samp(remaining) AS s FROM passes)
    )
    WHERE s > 0 AND len(inside) < len(remaining)
)
SELECT {sql.SERIES}, len(remaining) AS kept, samples - len(remaining) AS removed, rounds,
    list_avg(remaining) AS hist_avg, list_stddev_samp(remaining) AS std_dev
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY {sql.SERIES})
"""
