"""DuckDB SQL reference queries for the ingestion jobs."""

from driftwatch.plans import shared_sql as sql

_SAMPLE_FIELDS = "sample_uri, run_uri, test, metric, value, unit, timestamp, labels"

RESULT_FILE_IMPORT = f"""
WITH {sql.LINES}
SELECT {_SAMPLE_FIELDS}, file_path, line_no FROM first_lines ANTI JOIN raw_samples USING (sample_uri)
"""

DAILY_CYCLE = f"""
WITH {sql.LINES},
loaded AS (
    SELECT {_SAMPLE_FIELDS}, false AS imported FROM raw_samples
    UNION ALL
    SELECT {_SAMPLE_FIELDS}, true FROM first_lines ANTI JOIN raw_samples USING (sample_uri)
), {sql.build_sample_ctes("loaded")},
baselines AS (
    SELECT series, {sql.mean("value")} AS m, stddev_samp(value) AS s FROM distinct_samples
    WHERE day BETWEEN DATE '2024-01-20' AND DATE '2024-01-29' GROUP BY series
)
SELECT sample_uri, {sql.SERIES}, value, m AS hist_avg, s AS std_dev,
    if({sql.IS_SPIKE}, 'above', 'below') AS side, imported
FROM distinct_samples JOIN baselines USING (series)
WHERE day = DATE '2024-01-30' AND {sql.IS_ALERT}
"""

LOADED_FILE_CLEANUP = f"""
WITH {sql.LINES},
checked AS (SELECT *, sample_uri IN (SELECT sample_uri FROM raw_samples) AS loaded FROM lines)
SELECT file_path, max(uploaded_at) AS uploaded_at, count(*) AS line_count,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND NOT valid) AS invalid_lines,
    count(*) FILTER (valid AND loaded) AS loaded_lines,
    count(*) FILTER (valid AND NOT loaded) AS pending_lines,
    invalid_lines + pending_lines = 0 AS deletable
FROM checked GROUP BY file_path
"""

UPLOAD_LAG = f"""
WITH {sql.LINES},
timed AS (
    SELECT *, {sql.epoch_to_timestamp("timestamp")} AS time, uploaded_at::DATE AS upload_day,
        (epoch_us(uploaded_at) - epoch_us(time)) / 1e6 AS lag
    FROM first_lines
)
SELECT upload_day, test, count(*) AS samples,
    count(*) FILTER (upload_day - time::DATE > 2) AS too_late_samples,
    count(DISTINCT file_path) AS files, median(lag) AS median_lag_seconds,
    max(lag) AS max_lag_seconds
FROM timed WHERE time IS NOT NULL GROUP BY upload_day, test
"""

SAMPLE_VALIDATION = f"""
WITH {sql.SAMPLES}
SELECT sample_uri, test, metric, count(*) AS copies, CASE
    WHEN time IS NULL THEN 'bad_time'
    WHEN day > DATE '2024-01-30' THEN 'future'
    WHEN {sql.finite("value")} IS NULL THEN 'no_value'
    WHEN value <= 0 THEN 'not_positive'
    WHEN coalesce(labels, '') = '' THEN 'no_labels'
    WHEN NOT ({sql.IS_LATENCY} OR {sql.IS_THROUGHPUT}) THEN 'ok'
    WHEN NOT {sql.IS_COMPLETE} THEN 'no_series'
    WHEN sending_region LIKE '%|%' OR receiving_region LIKE '%|%' THEN 'bad_region'
    WHEN unit IS DISTINCT FROM if(test = 'ping', 'ms', 'Mbits/sec') THEN 'wrong_unit'
    ELSE 'ok' END AS status
FROM labelled GROUP BY ALL
"""

WIDE_TABLE_BUILD = f"""
WITH {sql.SAMPLES}
SELECT DISTINCT sample_uri, run_uri, test, metric, {sql.finite("value")} AS value, unit,
    time AS date_time, {sql.PATH},
    {sql.label("vm_1_gce_egress_bandwidth_tier")} AS vm_1_gce_egress_bandwidth_tier,
    {sql.label("vm_1_gce_nic_type")} AS vm_1_gce_nic_type,
    {sql.label("network_tier")} AS network_tier,
    {sql.label("vm_1_placement_group_style")} AS vm_1_placement_group_style,
    if(regexp_full_match({sql.label("vm_1_mtu")}, '[0-9]{{1,18}}'), {sql.label("vm_1_mtu")}, NULL)
        ::BIGINT AS vm_1_mtu,
    {sql.label("sending_thread_count")} AS sending_thread_count
FROM labelled WHERE time IS NOT NULL
"""

_NORMALIZE_TEMPLATE = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SAMPLE_REPAIR = f"""
WITH judged AS (
    SELECT DISTINCT *, [{_NORMALIZE_TEMPLATE.format("test")}, {_NORMALIZE_TEMPLATE.format("metric")}] AS name,
        name = ['ping', 'average latency'] AS latency, name = ['iperf', 'throughput'] AS throughput,
        if(latency, 'ping', if(throughput, 'iperf', test)) AS new_test,
        if(latency, 'Average Latency', if(throughput, 'Throughput', metric)) AS new_metric,
        {sql.epoch_to_timestamp("timestamp / 1000")} IS NOT NULL AS in_millis,
        coalesce(latency AND unit = 'us', false) AS in_micros,
        coalesce(throughput AND unit = 'Gbits/sec', false) AS in_gigabits
    FROM raw_samples
)
SELECT sample_uri, run_uri, new_test AS test, new_metric AS metric,
    if(in_micros, value / 1000, if(in_gigabits, value * 1000, value)) AS value,
    if(in_micros, 'ms', if(in_gigabits, 'Mbits/sec', unit)) AS unit,
    if(in_millis, timestamp / 1000, timestamp) AS timestamp, labels,
    judged.test != new_test OR judged.metric != new_metric AS name_repaired,
    in_millis AS time_repaired, in_micros OR in_gigabits AS unit_repaired
FROM judged
"""
