"""DuckDB reference query for the catalog migration."""

from driftwatch.plans import shared_sql as sql

CATALOG_MIGRATION = f"""
WITH {sql.PENDING},
published AS (
    SELECT 'raw_samples' AS source, day, false AS added FROM labelled
    UNION ALL SELECT source, entry_date, false FROM stored_entries
    UNION ALL SELECT 'prior_alerts', ({sql.epoch_to_timestamp("sample_timestamp")})::DATE, false
        FROM prior_alerts
    UNION ALL SELECT 'prior_alerts', day, true FROM breaches
)
SELECT source, day, count(*) AS stored_rows, count(*) FILTER (added) AS added_rows
FROM published GROUP BY ALL
"""
