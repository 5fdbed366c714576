from driftwatch.plans import generic_runs, ingestion
from driftwatch.series import THROUGHPUT
from driftwatch.sources.schemas import WIDE_SAMPLES
from tests.compare import rows_of
from tests.rows import SETUP, generic_alert, packed, sample, wide_sample
from tests.sites import make_dataframe, write_table

HISTORY = (100.0, 102.0, 98.0, 100.0)


def series(name: str, newest: float, history=HISTORY, **overrides) -> list[dict]:
    """Build a wide-format series, using ``name`` as its default IP type and latest sample URI."""
    overrides = {"ip_type": name} | overrides
    history_rows = [
        wide_sample(f"{name}-{n}", v, f"2024-01-2{n}", **overrides)
        for n, v in enumerate(history)
    ]
    return [*history_rows, wide_sample(name, newest, **overrides)]


def test_alert_run_compares_latest_sample_to_history_and_appends_alerts(site):
    site.deliver(
        prior_generic_alerts=[generic_alert("old")],
        wide_samples=[
            *series("spike", 200.0),
            *series("dip", 97.0),
            *series("drop", 90.0),
            *series("thin", 200.0, history=[100.0]),
            *series("unset", 200.0, vm_1_mtu=None),
            wide_sample("too old", 1e6, "2024-01-18 23:59:59", ip_type="spike"),
        ],
    )
    corrected_df = site.run(generic_runs.generic_alerts_corrected)
    assert rows_of(corrected_df, "sample_uri", "alert_condition") == [
        ("drop", "value (90) 3 std devs below mean (100)"),
        ("spike", "value (200) 3 std devs above mean (100)"),
        ("unset", "value (200) 3 std devs above mean (100)"),
    ]

    alerts_df = site.run(generic_runs.generic_alert_run)
    assert rows_of(alerts_df, "sample_uri", "mtu", "threshhold", "alert_condition") == [
        ("dip", "1460", 98.36701, "value (97) 1 std devs below mean (10)"),
        ("spike", "1460", 101.63299, "value (200) 1 std devs above mean (100)"),
    ]
    assert rows_of(site.read("prior_generic_alerts"), "sample_uri") == [
        "dip",
        "old",
        "spike",
    ]


def test_latest_sample_is_joined_to_history_of_every_unit(site):
    site.deliver(
        prior_generic_alerts=[generic_alert("old")],
        wide_samples=[
            *series("a", 900.0, ip_type="internal"),
            *series(
                "b", 900.0, history=[10.0, 12.0], ip_type="internal", unit="Gbits/sec"
            ),
        ],
    )
    alerts = rows_of(site.run(generic_runs.generic_alert_run), "sample_uri", "hist_avg")
    assert alerts == [("a", 11), ("a", 100), ("b", 11), ("b", 100)]


def test_latest_sample_breaks_timestamp_ties_by_greatest_uri(site):
    site.deliver(
        wide_samples=[
            wide_sample("a", 1.0),
            wide_sample("c", 3.0),
            wide_sample("c", 3.0),
            wide_sample("b", 2.0),
        ]
    )
    stats_df = site.run(generic_runs.leave_latest_out_stats)
    assert rows_of(stats_df, "sample_uri", "history_samples", "hist_avg") == [
        ("c", 2, 1.5)
    ]


def test_table_high_water_mark_thresholds_and_history_length_are_configurable(site):
    rows = (
        series("spike", 130.0)
        + series("in margin", 115.0)
        + series("noisy", 130.0, (1, 199))
    )
    write_table(site.data_dir, "lab", rows, like="wide_samples")
    site.deliver(
        prior_generic_alerts=[generic_alert("old", test="netperf", machine_type="tiny")]
    )
    alerts_df = site.run(
        generic_runs.generic_alert_run,
        generic_table="lab",
        generic_test="netperf",
        generic_machine_type="tiny",
        generic_sigmas=2.5,
        generic_margin=0.2,
        history_days=8,
    )
    actual = rows_of(
        alerts_df, "sample_uri", "table_name", "hist_range_days", "threshhold"
    )
    assert actual == [("spike", "lab", 8, 105)]


def test_alert_run_reads_catalog_view(spark, site):
    site.deliver(prior_generic_alerts=[generic_alert("old")])
    df = make_dataframe(spark, series("spike", 200.0), f"{WIDE_SAMPLES}, unrelated int")
    df.createOrReplaceGlobalTempView("lab")
    alerts_df = site.run(
        generic_runs.generic_alert_run, generic_table="global_temp.lab"
    )
    assert rows_of(alerts_df, "sample_uri", "table_name") == [
        ("spike", "global_temp.lab")
    ]


def test_sweep_uses_high_water_mark_per_machine_type_and_is_idempotent(site):
    site.deliver(
        prior_generic_alerts=[
            generic_alert("old", machine_type="due"),
            generic_alert("recent", "2024-01-30", machine_type="done"),
        ],
        wide_samples=[
            row
            for name in ("due", "done", "new")
            for row in series(name, 200.0, machine_type=name)
        ],
    )
    high_water_marks_df = site.run(generic_runs.generic_high_water_marks)
    pending_counts = dict(
        rows_of(high_water_marks_df, "machine_type", "pending_samples")
    )
    assert pending_counts == {"done": 0, "due": 5, "new": 0}
    assert rows_of(site.run(generic_runs.generic_alert_sweep), "table_name") == [
        "due_iperf"
    ]
    assert site.run(generic_runs.generic_alert_sweep).isEmpty()
    assert site.read("prior_generic_alerts").count() == 3


def test_backfill_reads_wide_table_built_from_raw_samples(site):
    site.deliver(
        raw_samples=[
            sample(
                f"s{day}", value, f"2024-01-2{day}", THROUGHPUT, labels=packed(**SETUP)
            )
            for day, value in enumerate([*HISTORY, 200.0])
        ]
    )
    site.run(ingestion.wide_table_build)
    site.run(generic_runs.generic_alert_backfill, generic_table="built_wide_samples")
    stored_alerts = rows_of(site.read("generic_backfill_alerts"), "sample_uri", "side")
    assert stored_alerts == [("s2", "below"), ("s4", "above")]
