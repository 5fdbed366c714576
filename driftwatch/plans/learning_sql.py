"""DuckDB SQL reference queries for the exactly reproducible parts of the machine learning jobs."""

from driftwatch.plans import shared_sql as sql

_REVIEW_LABELS = """
verdicts AS (
    SELECT sample_uri, last(is_real ORDER BY reviewed_at, review_id) AS label
    FROM alert_reviews WHERE is_real IN (0, 1) GROUP BY sample_uri
)"""

REVIEW_THRESHOLD_TUNING = f"""
WITH {_REVIEW_LABELS},
tried AS (
    SELECT sample_uri, test, metric, label, k, bool_or(coalesce(
        abs({sql.finite("sample_value")} - {sql.finite("hist_avg")}) > k * {sql.finite("std_dev")},
        false)) AS kept
    FROM (SELECT *, unnest([4, 5, 6, 8, 10, 15, 20, 30, 50]) AS k FROM prior_alerts)
    JOIN verdicts USING (sample_uri) GROUP BY ALL
)
SELECT test, metric, k, count(*) FILTER (kept AND label = 1) AS real_kept,
    count(*) FILTER (kept AND label = 0) AS noise_kept,
    count(*) FILTER (NOT kept AND label = 1) AS real_lost,
    real_kept / nullif(real_kept + noise_kept, 0) AS precision_rate,
    real_kept / nullif(real_kept + real_lost, 0) AS recall_rate
FROM tried GROUP BY test, metric, k
"""

# The remaining queries return a job's rows without its model output columns.

ALERT_LABELS = f"""
WITH {_REVIEW_LABELS}
SELECT sample_uri, label, CASE
    WHEN label IS NULL THEN 'unlabelled'
    WHEN min({sql.finite("sample_timestamp")}) < 1705449600 THEN 'train'
    ELSE 'test' END AS data_split
FROM prior_alerts LEFT JOIN verdicts USING (sample_uri) GROUP BY sample_uri, label
"""

SERIES_WITHOUT_BASELINE = f"""
WITH {sql.SAMPLES}, {sql.BASELINE_ENTRIES}
SELECT {sql.SERIES}, count(*) AS samples, median(value) AS observed_median FROM distinct_samples
WHERE day BETWEEN DATE '2024-01-20' AND DATE '2024-01-30' AND series NOT IN (
    SELECT series FROM ten_day_entries WHERE entry_date >= DATE '2023-12-31' AND m IS NOT NULL)
GROUP BY {sql.SERIES}
"""

NAIVE_FORECASTS = f"""
WITH {sql.SAMPLES},
qualified AS (
    SELECT series, median(value) AS naive FROM distinct_samples
    WHERE day BETWEEN DATE '2024-01-18' AND DATE '2024-01-27' GROUP BY series HAVING count(*) >= 5
)
SELECT sample_uri, value, naive FROM distinct_samples JOIN qualified USING (series)
WHERE {sql.IN_WINDOW}
"""

_WEEKS = ", ".join(
    f"least(2, greatest(0.5, median(value) FILTER (week = {n}) / median(value))) AS week{n}"
    for n in range(1, 7)
)

SERIES_SHAPES = f"""
WITH {sql.SAMPLES}
SELECT {sql.SERIES}, {_WEEKS}
FROM (SELECT *, (day - DATE '2023-12-20') // 7 + 1 AS week FROM distinct_samples)
WHERE value > 0 AND day BETWEEN DATE '2023-12-20' AND DATE '2024-01-30'
GROUP BY {sql.SERIES} HAVING count(DISTINCT week) = 6
"""
