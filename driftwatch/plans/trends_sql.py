"""DuckDB reference queries for the trend detectors."""

from driftwatch.plans import shared_sql as sql

ROBUST_ALERTS = f"""
WITH {sql.SAMPLES},
history AS (
    SELECT series, judged_day, value, median(value) OVER (PARTITION BY series, judged_day) AS centre
    FROM (SELECT *, DATE '2024-01-28' + unnest([0, 1, 2]) AS judged_day FROM distinct_samples)
    WHERE judged_day - day BETWEEN 1 AND 10
),
centres AS (
    SELECT series, judged_day AS day, count(*) AS history_samples, min(centre) AS hist_median,
        median(abs(value - centre)) AS hist_mad
    FROM history GROUP BY series, judged_day
)
SELECT sample_uri, {sql.SERIES}, value, if(value > hist_median, 'above', 'below') AS side,
    history_samples, hist_median, hist_mad
FROM distinct_samples JOIN centres USING (series, day)
WHERE history_samples >= 5
    AND abs(value - hist_median) > greatest(1.4826e0 * {sql.K} * hist_mad, 0.05 * abs(hist_median))
"""

WEEKLY_REGRESSIONS = f"""
WITH {sql.SAMPLES},
weeks AS (
    SELECT {sql.SERIES}, count(a) AS before_samples, count(b) AS after_samples,
        avg(a) AS before_avg, avg(b) AS after_avg,
        sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)) AS e,
        if(test = 'ping', 1, -1) * (avg(b) - avg(a)) AS w
    FROM (
        SELECT *, if(day BETWEEN DATE '2024-01-17' AND DATE '2024-01-23', value, NULL) AS a,
            if(day BETWEEN DATE '2024-01-24' AND DATE '2024-01-30', value, NULL) AS b
        FROM distinct_samples
    )
    GROUP BY {sql.SERIES} HAVING count(a) >= 3 AND count(b) >= 3
)
SELECT * EXCLUDE (e, w), w / nullif(e, 0) AS t_score
FROM weeks WHERE before_avg > 0 AND w > 3 * e AND w > 0.05 * before_avg
"""

_DAILY = f"""{sql.SAMPLES},
daily AS MATERIALIZED (
    SELECT series, {sql.SERIES}, day, median(value) AS daily_value,
        row_number() OVER (PARTITION BY series ORDER BY day) AS i
    FROM distinct_samples WHERE day <= DATE '2024-01-30' GROUP BY series, {sql.SERIES}, day
)"""

CUSUM_DRIFT_ALERTS = f"""
WITH RECURSIVE {_DAILY},
scores AS (
    SELECT series, 7::BIGINT AS i, median(daily_value) AS target, 0::DOUBLE AS score
    FROM daily WHERE daily.i <= 7 GROUP BY series HAVING median(daily_value) > 0
    UNION ALL
    SELECT d.series, d.i, target, greatest(0, if(score > 0.25, 0, score)
        + if(test = 'ping', 1, -1) * ((daily_value - target) / target) - 0.025)
    FROM scores p JOIN daily d ON d.series = p.series AND d.i = p.i + 1
)
SELECT {sql.SERIES}, day, daily_value, target, score
FROM scores JOIN daily USING (series, i) WHERE score > 0.25
"""

EWMA_CONTROL_CHART = f"""
WITH RECURSIVE {_DAILY},
chart AS (
    SELECT series, i, daily_value AS level, 0::DOUBLE AS variance, false AS breach
    FROM daily WHERE i = 1
    UNION ALL
    SELECT series, i, level + 0.2 * d, 0.8 * (variance + 0.2 * (d * d)),
        i >= 8 AND abs(d) > 0.05 * abs(level) AND abs(d) > {sql.K} * sqrt(variance)
    FROM (
        SELECT n.series, n.i, test, level, variance, daily_value - level AS d
        FROM chart p JOIN daily n ON n.series = p.series AND n.i = p.i + 1
    )
)
SELECT {sql.SERIES}, day, daily_value, level, breach FROM chart JOIN daily USING (series, i)
"""

# Binary segmentation: each row is an accepted split of the segment [`low`, `high`) at index `cut`.
# The anchor rows are placeholder splits whose right segment is the entire series.
LEVEL_SHIFT_DETECTION = f"""
WITH RECURSIVE {_DAILY},
lines AS (SELECT series, list(daily_value ORDER BY day) AS v FROM daily GROUP BY series),
cuts AS (
    SELECT series, 1::BIGINT AS low, 1::BIGINT AS cut, len(v) + 1 AS high,
        NULL::DOUBLE AS before_avg, NULL::DOUBLE AS after_avg
    FROM lines
    UNION ALL
    SELECT series, a, c, b, list_avg(v[a:c - 1]) AS earlier, list_avg(v[c:b - 1]) AS later
    FROM (
        SELECT *, (b - a) * list_var_pop(v[a:b - 1]) AS uncut,
            (c - a) * list_var_pop(v[a:c - 1]) + (b - c) * list_var_pop(v[c:b - 1]) AS error
        FROM (
            SELECT *, unnest(range(a + 3, b - 2)) AS c
            FROM (SELECT series, unnest([low, cut]) AS a, unnest([cut, high]) AS b FROM cuts)
            JOIN lines USING (series)
        )
        QUALIFY row_number() OVER (PARTITION BY series, a ORDER BY error, c) = 1
    )
    WHERE error < 0.5 * uncut AND abs(later - earlier) > 0.1 * abs(earlier)
)
SELECT {sql.SERIES}, day AS shift_day, before_avg, after_avg,
    (after_avg > before_avg) = (test = 'ping') AS worse
FROM cuts JOIN daily USING (series) WHERE i = cut AND cut > 1
"""
