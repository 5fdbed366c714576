"""Common table expressions for the ``*_sql`` modules.

Those modules define each job's expected result under the default settings, as plain DuckDB SQL over
the input tables. These reference queries favour readability over scalability, and the tests check
every job against them.
"""

PATH = "sending_region, receiving_region, sending_zone, receiving_zone, machine_type, ip_type"
SERIES = f"test, metric, {PATH}, sending_thread_count"
SETUP = (
    f"{PATH}, vm_1_gce_egress_bandwidth_tier, vm_1_gce_nic_type, network_tier,"
    " vm_1_placement_group_style, vm_1_mtu, sending_thread_count"
)
WIDE_SERIES = f"{SETUP}, test, metric, unit"
REGION_SERIES = SERIES.replace("sending_zone, receiving_zone, ", "")

IS_LATENCY = "(test = 'ping' AND metric = 'Average Latency')"
IS_THROUGHPUT = "(test = 'iperf' AND metric = 'Throughput')"
IN_WINDOW = "day BETWEEN DATE '2024-01-28' AND DATE '2024-01-30'"
IS_COMPLETE = (
    "("
    + " AND ".join(f"{name} IS NOT NULL" for name in PATH.split(", "))
    + " AND (test = 'ping' OR sending_thread_count IS NOT NULL))"
)

# Predicates on a sample value, the baseline mean m and the standard deviation s.
K = "if(test = 'ping', 4, 5)"
IS_SPIKE = f"(value > m + {K} * s AND value > m + 0.05 * m)"
IS_ALERT = (
    f"({IS_SPIKE} OR (test = 'iperf' AND value < m - 5 * s AND value > m - 0.05 * m))"
)
IS_DEGRADED = (
    f"if(test = 'ping', {IS_SPIKE}, value < m - 5 * s AND value < m - 0.05 * m)"
)
IS_GENERIC_SPIKE = "(value > m + s AND value > m + 0.05 * m)"
IS_GENERIC_ALERT = f"({IS_GENERIC_SPIKE} OR (value < m - s AND value > m - 0.05 * m))"


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def mean(expr: str) -> str:
    """Return a SQL aggregate for the mean that is exact when all values are equal."""
    return f"if(min({expr}) = max({expr}), min({expr}), avg({expr}))"


def rounded(expr: str, decimals: int) -> str:
    """Return SQL that rounds half away from zero and never produces negative zero."""
    return f"(round(({expr}) * 1e{decimals}) / 1e{decimals} + 0)"


def format_decimal(expr: str, decimals: int) -> str:
    """Return SQL that rounds a number and formats it without trailing zeros."""
    return f"rtrim(rtrim(printf('%.{decimals}f', {rounded(expr, decimals)}), '0'), '.')"


def epoch_to_timestamp(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp, or null outside years 2000-2099."""
    return (
        f"CASE WHEN {seconds} >= 946684800 AND {seconds} < 4102444800"
        f" THEN make_timestamp(round({seconds} * 1e6)::BIGINT) END"
    )


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp with time zone to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that renders a timestamp in the format used by alerts."""
    return f"rtrim(rtrim(strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00'"


def label(key: str, labels: str = "labels") -> str:
    """Return SQL that extracts the first value of a label."""
    return rf"regexp_extract_all({labels}, '\|{key}:([^|]*)\|', 1)[1]"


def region(key: str) -> str:
    """Return SQL that extracts the region from a zone label."""
    return rf"regexp_extract_all(labels, '\|{key}:([^-]*-[^-]*)-[^|]*\|', 1)[1]"


def series_id(columns: str) -> str:
    """Return SQL that serializes the columns into a null-safe composite key."""
    casts = ", ".join(f"{name}::VARCHAR" for name in columns.split(", "))
    return f"to_json([{casts}])::VARCHAR"


def build_sample_ctes(source: str) -> str:
    """Build CTEs to parse, filter and deduplicate: ``labelled``, ``usable``, ``distinct_samples``."""
    return f"""
labelled AS (
    SELECT *, {epoch_to_timestamp("timestamp")} AS time, time::DATE AS day,
        {region("sending_zone")} AS sending_region,
        {region("receiving_zone")} AS receiving_region,
        {label("sending_zone")} AS sending_zone,
        {label("receiving_zone")} AS receiving_zone,
        {label("vm_1_machine_type")} AS machine_type,
        {label("ip_type")} AS ip_type,
        if(test = 'ping', NULL, {label("sending_thread_count")}) AS sending_thread_count,
        {series_id(SERIES)} AS series
    FROM {source}
),
usable AS (
    FROM labelled
    WHERE ({IS_LATENCY} OR {IS_THROUGHPUT}) AND isfinite(value) AND time IS NOT NULL
        AND {IS_COMPLETE}
),
distinct_samples AS (SELECT DISTINCT * FROM usable)"""


SAMPLES = build_sample_ctes("raw_samples")

BASELINE_ENTRIES = f"""
stored_entries AS (
    SELECT *, {series_id(SERIES)} AS series, {finite("hist_avg")} AS m, {finite("std_dev")} AS s
    FROM (
        SELECT 'historic_latency' AS source, * FROM historic_latency
        UNION ALL BY NAME
        SELECT 'historic_throughput' AS source, * FROM historic_throughput
    )
),
entries AS (
    FROM stored_entries WHERE if(source = 'historic_latency', {IS_LATENCY}, {IS_THROUGHPUT})
),
dated_entries AS (
    SELECT series, hist_range_days, entry_date, m, s FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY series, hist_range_days, entry_date
        ORDER BY m DESC NULLS LAST, s DESC NULLS LAST) = 1
),
ten_day_entries AS (FROM dated_entries WHERE hist_range_days = 10),
current_entries AS (
    FROM dated_entries WHERE entry_date >= DATE '2023-12-31'
    QUALIFY entry_date = max(entry_date) OVER (PARTITION BY series, hist_range_days)
),
baselines AS (
    FROM current_entries WHERE hist_range_days = 10 AND m IS NOT NULL AND s IS NOT NULL
)"""

MARKS = f"""
marks AS (
    SELECT test, metric, max({finite("sample_timestamp")}) AS mark FROM prior_alerts GROUP BY ALL
)"""

PENDING = f"""{SAMPLES}, {BASELINE_ENTRIES}, {MARKS},
pending AS (FROM usable JOIN marks USING (test, metric) WHERE {IN_WINDOW} AND timestamp > mark),
breaches AS (FROM pending JOIN baselines USING (series) WHERE {IS_ALERT})"""

SAMPLES_WITH_BASELINES = f"""{SAMPLES}, {BASELINE_ENTRIES},
dated_samples AS (
    SELECT d.*, entry_date, m, s
    FROM distinct_samples d ASOF JOIN ten_day_entries e
        ON d.series = e.series AND d.day >= e.entry_date
),
judged AS (FROM dated_samples WHERE day - entry_date <= 30 AND m IS NOT NULL AND s IS NOT NULL)"""

ALERT_COLUMNS = f"""
    sending_region AS s_reg, receiving_region AS r_reg,
    sending_zone AS s_zone, receiving_zone AS r_zone,
    {rounded("m", 2)} AS hist_avg,
    {rounded(f"if(value > m + {K} * s, m + {K} * s, m - {K} * s)", 3)} AS threshhold,
    {rounded("value", 2)} AS sample_value, true AS alert, {format_timestamp("time")} AS sample_date,
    test, metric, entry_date::VARCHAR AS hist_entry_date, s AS std_dev,
    printf('value (%s) %d std devs %s mean (%s)', {format_decimal("value", 2)}, {K},
        if(value > m + {K} * s, 'above', 'below'), {format_decimal("m", 2)}) AS alert_condition,
    run_uri, sample_uri, timestamp AS sample_timestamp, if(test = 'ping', labels, NULL) AS labels"""

MONITORED_SAMPLES = f"""
watched AS (
    SELECT * REPLACE ({utc("date_time")} AS date_time, {finite("value")} AS value),
        {utc("date_time")}::DATE AS day, {series_id(WIDE_SERIES)} AS series
    FROM wide_samples
    WHERE metric IN ('Throughput', 'TCP_STREAM_Throughput', 'TCP_RR_Latency_p50')
),
watched_samples AS (SELECT DISTINCT * FROM watched WHERE value IS NOT NULL)"""

_NUMBER = "'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'"
_IS_VALID = " AND ".join(
    [
        *(
            f"json_type(doc, '$.{name}') = 'VARCHAR' AND {name} != ''"
            for name in ("sample_uri", "run_uri", "test", "metric")
        ),
        f"json_type(doc, '$.timestamp') IN ({_NUMBER})",
        f"coalesce(json_type(doc, '$.value'), 'NULL') IN ('NULL', {_NUMBER})",
        "coalesce(json_type(doc, '$.unit'), 'NULL') IN ('NULL', 'VARCHAR')",
        "coalesce(json_type(doc, '$.labels'), 'NULL') IN ('NULL', 'VARCHAR')",
    ]
)
LINES = f"""
lines AS (
    SELECT file_path, line_no, {utc("uploaded_at")} AS uploaded_at, trim(body, ' ') = '' AS blank,
        doc ->> 'sample_uri' AS sample_uri, doc ->> 'run_uri' AS run_uri,
        doc ->> 'test' AS test, doc ->> 'metric' AS metric,
        try_cast(doc ->> 'value' AS DOUBLE) AS value, doc ->> 'unit' AS unit,
        try_cast(doc ->> 'timestamp' AS DOUBLE) AS timestamp, doc ->> 'labels' AS labels,
        coalesce({_IS_VALID}, false) AS valid
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM result_lines)
),
valid_lines AS (FROM lines WHERE valid),
first_lines AS (
    SELECT *, count(*) OVER (PARTITION BY sample_uri) AS copies FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY sample_uri ORDER BY uploaded_at, file_path, line_no) = 1
)"""


def build_label_pairs_cte(source: str) -> str:
    """Build the ``pairs`` CTE of label keys and values. ``source`` must have one row per sample."""
    return f"""
pieces AS (
    SELECT * EXCLUDE (labels), unnest(string_split(labels, '|')[2:-2]) AS piece,
        generate_subscripts(string_split(labels, '|')[2:-2], 1) AS place
    FROM {source}
),
pairs AS (
    SELECT *, piece[:strpos(piece, ':') - 1] AS label_key,
        piece[strpos(piece, ':') + 1:] AS label_value
    FROM pieces WHERE strpos(piece, ':') > 1
    QUALIFY place = min(place) OVER (PARTITION BY sample_uri, label_key)
)"""
