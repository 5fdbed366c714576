"""DuckDB SQL reference queries for the generic alert jobs."""

from driftwatch.plans import shared_sql as sql

_IS_RECENT = "day BETWEEN DATE '2024-01-19' AND DATE '2024-01-30'"
_MARKS = f"""
marks AS (
    SELECT test, machine_type, {sql.utc("max(sample_date)")} AS mark
    FROM prior_generic_alerts GROUP BY ALL
)"""


def _build_standard_check_query(
    partition_by: str, watermark_key: str, table_name: str
) -> str:
    return f"""
WITH {sql.MONITORED_SAMPLES}, {_MARKS},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY {partition_by} ORDER BY date_time DESC, sample_uri DESC) = 1 AS is_newest
    FROM watched WHERE {_IS_RECENT}
),
histories AS (
    SELECT {sql.SETUP}, test, metric, {sql.mean("value")} AS m, stddev_samp(value) AS s
    FROM ranked WHERE NOT is_newest GROUP BY {sql.WIDE_SERIES}
)
SELECT sending_region, receiving_region, sending_zone, receiving_zone, test, metric, machine_type,
    10::BIGINT AS hist_range_days, vm_1_mtu::VARCHAR AS mtu,
    vm_1_gce_egress_bandwidth_tier AS egress_bandwidth_tier, vm_1_gce_nic_type AS nic_type,
    network_tier, vm_1_placement_group_style AS placement_group_style,
    {sql.rounded("m", 5)} AS hist_avg, {sql.rounded("value", 5)} AS sample_value,
    date_time AS sample_date, {sql.format_timestamp("date_time")} AS sample_date_str, run_uri, sample_uri,
    {sql.rounded("if(value > m + s, m + s, m - s)", 5)} AS threshhold, true AS alert,
    printf('value (%s) 1 std devs %s mean (%s)', {sql.format_decimal("value", 5)},
        if(value > m + s, 'above', 'below'),
        if(value > m + s, {sql.format_decimal("m", 5)}, '10')) AS alert_condition,
    {table_name} AS table_name, sending_thread_count
FROM ranked r JOIN histories USING ({sql.SETUP}, test, metric)
WHERE is_newest AND {sql.IS_GENERIC_ALERT}
    AND date_time > (SELECT mark FROM marks k WHERE (k.test, k.machine_type) = ({watermark_key}))
"""


GENERIC_ALERT_RUN = _build_standard_check_query(
    f"{sql.SETUP}, metric, unit", "'iperf', 'q2-general-80'", "'wide_samples'"
)

GENERIC_ALERT_SWEEP = _build_standard_check_query(
    sql.WIDE_SERIES, "r.test, r.machine_type", "machine_type || '_' || test"
)


def build_history_ctes(partition_by: str) -> str:
    """Build the ``judged`` CTE: the latest sample per partition, with 11-day lookback stats."""
    return f"""{sql.MONITORED_SAMPLES},
past AS (FROM watched_samples WHERE day <= DATE '2024-01-30'),
lasts AS (
    FROM past
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY date_time DESC, sample_uri DESC) = 1
),
histories AS (
    SELECT l.sample_uri, count(*) AS history_samples, {sql.mean("h.value")} AS m,
        stddev_samp(h.value) AS s
    FROM lasts l JOIN past h
        ON h.series = l.series AND h.day BETWEEN l.day - 11 AND l.day
        AND h.sample_uri != l.sample_uri
    GROUP BY l.sample_uri
),
judged AS (
    SELECT *, if({sql.IS_GENERIC_SPIKE}, 'above', 'below') AS side
    FROM lasts JOIN histories USING (sample_uri)
)"""


GENERIC_ALERT_BACKFILL = f"""
WITH {build_history_ctes("series, day")}
SELECT sample_uri, day, value, side, history_samples, m AS hist_avg, s AS std_dev
FROM judged WHERE {sql.IS_GENERIC_ALERT}
"""

_HELD_OUT = f"""{sql.MONITORED_SAMPLES},
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY series ORDER BY date_time DESC, sample_uri DESC) AS age
    FROM watched_samples WHERE {_IS_RECENT}
),
histories AS (
    SELECT series, count(*) AS n, {sql.mean("value")} AS m, stddev_samp(value) AS s
    FROM ranked WHERE age > 1 GROUP BY series
),
held_out AS (FROM ranked LEFT JOIN histories USING (series) WHERE age = 1)"""

LEAVE_LATEST_OUT_STATS = f"""
WITH {_HELD_OUT}
SELECT {sql.WIDE_SERIES}, sample_uri, date_time, value, coalesce(n, 0) AS history_samples,
    m AS hist_avg, s AS std_dev
FROM held_out
"""

GENERIC_ALERTS_CORRECTED = f"""
WITH {_HELD_OUT}, {_MARKS},
sided AS (
    SELECT *, CASE
        WHEN value > m + 3 * s AND value > m + 0.05 * m THEN 'above'
        WHEN value < m - 3 * s AND value < m - 0.05 * m THEN 'below' END AS side
    FROM held_out LEFT JOIN marks USING (test, machine_type)
    WHERE mark IS NULL OR date_time > mark
)
SELECT sample_uri, {sql.WIDE_SERIES}, date_time, {sql.rounded("value", 5)} AS sample_value,
    {sql.rounded("m", 5)} AS hist_avg,
    {sql.rounded("if(side = 'above', m + 3 * s, m - 3 * s)", 5)} AS threshhold,
    printf('value (%s) 3 std devs %s mean (%s)', {sql.format_decimal("value", 5)}, side,
        {sql.format_decimal("m", 5)}) AS alert_condition
FROM sided WHERE side IS NOT NULL
"""

WIDE_SAMPLE_RECENCY = f"""
WITH {sql.MONITORED_SAMPLES},
ranked AS (
    SELECT {sql.WIDE_SERIES}, sample_uri, date_time, value,
        {sql.SETUP.replace(",", " IS NOT NULL AND")} IS NOT NULL AS setup_is_complete,
        row_number() OVER (
            PARTITION BY {sql.SETUP}, metric, unit
            ORDER BY date_time DESC, sample_uri DESC) AS recency
    FROM watched WHERE {_IS_RECENT}
)
SELECT *, row_number() OVER (PARTITION BY {sql.WIDE_SERIES} ORDER BY recency) AS recency_in_test
FROM ranked
"""

GENERIC_HIGH_WATER_MARKS = f"""
WITH {sql.MONITORED_SAMPLES}, {_MARKS}
SELECT test, machine_type, mark, count(DISTINCT sample_uri) AS window_samples,
    count(DISTINCT sample_uri) FILTER (date_time > mark) AS pending_samples
FROM watched LEFT JOIN marks USING (test, machine_type) WHERE {_IS_RECENT} GROUP BY ALL
"""
