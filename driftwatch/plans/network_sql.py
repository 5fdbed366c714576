"""DuckDB reference queries for the network reports."""

from driftwatch.plans import shared_sql as sql
from driftwatch.series import NETWORK_SETTINGS, WIDE_SERIES_COLUMNS

REGION_PAIR_MATRIX = f"""
WITH {sql.SAMPLES}
SELECT sending_region, receiving_region, ip_type,
    count(latency) AS latency_samples, quantile_cont(latency, 0.5) AS latency_p50,
    quantile_cont(latency, 0.95) AS latency_p95,
    count(throughput) AS throughput_samples, quantile_cont(throughput, 0.5) AS throughput_p50,
    quantile_cont(throughput, 0.05) AS throughput_p05
FROM (
    SELECT *, if(test = 'ping', value, NULL) AS latency,
        if(test = 'iperf', value, NULL) AS throughput
    FROM distinct_samples
)
GROUP BY ALL
"""

DIRECTION_ASYMMETRY = f"""
WITH {sql.SAMPLES},
links AS (
    SELECT test, metric, least(sending_zone, receiving_zone) AS zone_a,
        greatest(sending_zone, receiving_zone) AS zone_b, machine_type, ip_type,
        sending_thread_count,
        count(*) FILTER (sending_zone < receiving_zone) AS forward_samples,
        count(*) FILTER (sending_zone > receiving_zone) AS backward_samples,
        median(value) FILTER (sending_zone < receiving_zone) AS forward_median,
        median(value) FILTER (sending_zone > receiving_zone) AS backward_median
    FROM distinct_samples WHERE value > 0 GROUP BY ALL
)
SELECT *, forward_median / backward_median AS ratio,
    forward_median > 1.1 * backward_median OR backward_median > 1.1 * forward_median AS asymmetric
FROM links WHERE forward_samples > 0 AND backward_samples > 0
"""


def _build_ratio_query(setting: str) -> str:
    join_keys = (name for name in WIDE_SERIES_COLUMNS if name != setting)
    return f"""
    SELECT '{setting}' AS setting, a.{setting}::VARCHAR AS value_a, b.{setting}::VARCHAR AS value_b,
        a.test, a.metric, b.typical / a.typical AS ratio
    FROM medians a JOIN medians b
        ON {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in join_keys)}
    WHERE value_a < value_b"""


SETTING_COMPARISON = f"""
WITH {sql.MONITORED_SAMPLES},
medians AS (
    SELECT {sql.WIDE_SERIES}, median(value) AS typical FROM watched_samples WHERE value > 0
    GROUP BY ALL
),
ratios AS ({" UNION ALL ".join(map(_build_ratio_query, NETWORK_SETTINGS))})
SELECT setting, value_a, value_b, test, metric, count(*) AS pairs, median(ratio) AS median_ratio,
    min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY ALL
"""

PROVIDER_AGREEMENT = f"""
WITH ours AS (
    WITH {sql.SAMPLES}
    SELECT series, day, avg(value) AS our_mean
    FROM distinct_samples ANTI JOIN provider_samples USING (sample_uri)
    WHERE test = 'ping' AND value > 0 AND unit = 'ms' GROUP BY ALL
),
theirs AS (
    WITH {sql.build_sample_ctes("provider_samples")}
    SELECT provider, series, day, avg(value) AS their_mean FROM distinct_samples
    WHERE test = 'ping' AND value > 0 GROUP BY ALL
)
SELECT provider, count(*) AS series_days, quantile_cont(ratio, 0.05) AS low_ratio,
    median(ratio) AS median_ratio, quantile_cont(ratio, 0.95) AS high_ratio
FROM (SELECT provider, their_mean / our_mean AS ratio FROM ours JOIN theirs USING (series, day))
GROUP BY provider
"""
