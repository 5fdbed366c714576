"""Tests for catalog tables and session-scoped temporary views."""

import uuid
from datetime import UTC, datetime

import pytest

from driftwatch.plans import alert_runs, catalog, ingestion
from tests.compare import rows_of
from tests.rows import entry, make_seed_tables, sample


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def test_catalog_tables_accept_alerts_and_migration_is_idempotent(
    spark, site, database
):
    spikes = [sample("spike", 150.0)] * 2
    site.deliver(
        **make_seed_tables(), raw_samples=[*spikes, sample("timeless", 1.0, 0.0)]
    )
    first_run_df = site.run(catalog.catalog_migration, catalog_database=database)
    rerun_df = site.run(catalog.catalog_migration, catalog_database=database)

    assert (
        sum(rows_of(first_run_df, "added_rows")) == 2
        and sum(rows_of(rerun_df, "added_rows")) == 0
    )
    columns = ("source", "day", "stored_rows")
    assert rows_of(rerun_df, *columns) == rows_of(first_run_df, *columns)
    assert ("raw_samples", None, 1) in rows_of(first_run_df, *columns)
    alerts_df = spark.sql(
        f"FROM {database}.prior_alerts SELECT * WHERE sample_day = '2024-01-29'"
    )
    assert (
        rows_of(alerts_df, "alert_condition")
        == ["value (150) 4 std devs above mean (100)"] * 2
    )
    assert spark.sql(f"SHOW PARTITIONS {database}.prior_alerts").count() == 2


def test_migration_reregisters_dropped_table_with_appended_rows(spark, site, database):
    site.deliver(**make_seed_tables(), raw_samples=[sample("spike", 150.0)])
    site.run(catalog.catalog_migration, catalog_database=database)
    spark.sql(f"DROP TABLE {database}.prior_alerts")
    rerun_df = site.run(catalog.catalog_migration, catalog_database=database)
    assert sum(rows_of(rerun_df, "added_rows")) == 0
    assert "spike" in rows_of(spark.table(f"{database}.prior_alerts"), "sample_uri")


def test_run_on_catalog_defaults_to_current_date(spark, site, database):
    now = datetime.now(UTC)
    site.deliver(
        **make_seed_tables(), raw_samples=[sample("now", 150.0, now.timestamp())]
    )
    site.deliver(historic_latency=[entry(now.date().isoformat())])
    site.run(catalog.catalog_migration, catalog_database=database)
    new_alerts_df = catalog.run_on_catalog(
        spark, catalog.TableNames.in_database(database)
    )
    assert rows_of(new_alerts_df, "sample_uri") == ["now"]


def test_views_expose_current_rows_of_input_and_output_tables(spark, site):
    site.deliver(
        **make_seed_tables(), raw_samples=[sample("spike", 150.0), sample("zero", 0.0)]
    )
    site.run(alert_runs.latency_alert_run)
    site.run(ingestion.sample_validation)
    assert "site_prior_alerts_log" not in site.workspace().create_views("site_")
    joined_df = spark.sql(
        "SELECT * FROM site_prior_alerts JOIN site_clean_samples USING (sample_uri)"
    )
    assert rows_of(joined_df, "sample_uri") == ["spike"]
