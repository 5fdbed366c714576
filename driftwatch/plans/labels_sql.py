"""DuckDB SQL reference queries for the label jobs."""

from driftwatch.plans import shared_sql as sql

LABEL_EXTRACT = f"""
WITH {sql.SAMPLES}
SELECT sample_uri, time AS sample_time,
    {sql.label("vm_1_zone")} AS vm1_zone, {sql.label("vm_2_zone")} AS vm2_zone,
    sending_zone, receiving_zone,
    {sql.region("vm_1_zone")} AS vm1_region, {sql.region("vm_2_zone")} AS vm2_region,
    sending_region, receiving_region, machine_type, ip_type,
    {sql.label("sending_thread_count")} AS sending_thread_count
FROM labelled
"""

_PAIRS = f"""
samples AS (SELECT DISTINCT sample_uri, test, labels FROM raw_samples), {sql.build_label_pairs_cte("samples")}"""

LABEL_PAIRS = f"""
WITH {_PAIRS}
SELECT sample_uri, label_key, label_value FROM pairs
"""

LABEL_KEY_PROFILE = f"""
WITH {_PAIRS},
per_value AS (SELECT test, label_key, label_value, count(*) AS n FROM pairs GROUP BY ALL),
per_test AS (SELECT test, count(*) AS total FROM samples GROUP BY test)
SELECT test, label_key, sum(n)::BIGINT AS samples, sum(n) / total AS share,
    sum(if(label_value = '', n, 0))::BIGINT AS empty_values, count(*) AS distinct_values,
    first(label_value ORDER BY n DESC, label_value) AS top_value, max(n) AS top_value_samples
FROM per_value JOIN per_test USING (test) GROUP BY test, label_key, total
"""
