from datetime import date

import pytest

from driftwatch.plans import alert_history, alert_runs
from driftwatch.series import THROUGHPUT
from driftwatch.sources.alert_store import AlertStore
from driftwatch.sources.tables import WriteError
from tests.compare import rows_of
from tests.rows import alert, entry, to_epoch_seconds, packed, make_seed_tables, sample

PRIOR_ALERT_URIS = ["old-latency", "old-throughput"]


@pytest.fixture
def running(site):
    site.deliver(**make_seed_tables())
    return site


def test_latency_spike_is_stored_and_logged_with_alert_condition(running):
    time = "2024-01-29 11:19:46.59"
    non_alerting = [
        sample("at the margin", 105.0),
        sample("dip", 95.5),
        sample("drop", 1.0),
    ]
    running.deliver(raw_samples=[sample("spike", 106.504, time), *non_alerting])
    expected = alert(
        "spike",
        time,
        sample_value=106.5,
        sample_date=f"{time}+00",
        hist_entry_date="2024-01-28",
        alert_condition="value (106.5) 4 std devs above mean (100)",
        labels=packed(),
    )
    assert running.run(alert_runs.latency_alert_run).toArrow().to_pylist() == [expected]
    assert rows_of(running.read("prior_alerts"), "sample_uri") == [
        *PRIOR_ALERT_URIS,
        "spike",
    ]
    assert running.log_batches() == [
        [{"message": "Benchmark Alert", "labels": expected}]
    ]


def test_throughput_alerts_on_spikes_and_small_dips_and_checks_drops_separately(
    running,
):
    values = {"spike": 106.0, "dip": 97.0, "drop": 50.0, "usual": 99.0}
    running.deliver(
        historic_throughput=[entry("2024-01-29", THROUGHPUT, std_dev=0.5)],
        raw_samples=[
            sample(name, value, kind=THROUGHPUT) for name, value in values.items()
        ]
        + [
            sample(
                "other",
                200.0,
                kind=THROUGHPUT,
                labels=packed(sending_thread_count="01"),
            )
        ],
    )
    two_sided_df = running.run(alert_runs.throughput_drop_alerts)
    assert rows_of(two_sided_df, "sample_uri", "side") == [
        ("drop", "below"),
        ("spike", "above"),
    ]

    running.run(alert_runs.throughput_alert_run)
    stored_df = running.read("prior_alerts").filter("alert_condition IS NOT NULL")
    assert rows_of(
        stored_df, "sample_uri", "threshhold", "alert_condition", "labels"
    ) == [
        ("dip", 97.5, "value (97) 5 std devs below mean (100)", None),
        ("spike", 102.5, "value (106) 5 std devs above mean (100)", None),
    ]


def test_uses_latest_unexpired_baseline_even_if_incomplete(site):
    entries = {
        "newest": [entry("2024-01-27", hist_avg=200.0), entry(), entry(hist_avg=90.0)],
        "other range": [
            entry(),
            entry("2024-01-29", hist_range_days=30, hist_avg=200.0),
        ],
        "just in time": [entry("2023-12-31")],
        "expired": [entry("2023-12-30")],
        "incomplete": [entry(), entry("2024-01-29", std_dev=None)],
    }
    site.deliver(
        historic_latency=[
            row | {"ip_type": name} for name in entries for row in entries[name]
        ],
        raw_samples=[
            sample(name, 150.0, labels=packed(ip_type=name)) for name in entries
        ],
        prior_alerts=[alert("old")],
    )
    alerts = rows_of(site.run(alert_runs.latency_alert_run), "sample_uri", "hist_avg")
    assert alerts == [("just in time", 100), ("newest", 100), ("other range", 100)]


def test_run_skips_samples_up_to_high_water_mark_and_merge_inserts_them_once(running):
    high_water_mark = to_epoch_seconds("2024-01-29")
    times = {
        "before": high_water_mark - 1,
        "at": high_water_mark,
        "after": high_water_mark + 0.5,
    }
    running.deliver(
        prior_alerts=[alert("mark", high_water_mark)],
        raw_samples=[sample(name, 150.0, time) for name, time in times.items()] * 2,
    )
    preview = dict(
        rows_of(running.run(alert_runs.alert_run_preview), "sample_uri", "outcome")
    )
    assert preview == {"before": "behind_mark", "at": "behind_mark", "after": "alert"}
    assert (
        rows_of(running.run(alert_runs.latency_alert_run), "sample_uri")
        == ["after"] * 2
    )

    merged_df = running.run(alert_runs.alert_merge_new)
    assert rows_of(merged_df, "sample_uri", "behind_mark") == [
        ("at", True),
        ("before", True),
    ]
    assert running.run(alert_runs.alert_merge_new).isEmpty()
    assert running.read("prior_alerts").count() == len(PRIOR_ALERT_URIS) + 5


def test_new_installation_raises_no_alerts_until_bootstrapped(site):
    site.deliver(historic_latency=[entry()], raw_samples=[sample("first", 150.0)])
    assert site.run(alert_runs.latency_alert_run).isEmpty()
    site.run(alert_runs.latency_alert_run, bootstrap=True)
    site.deliver(raw_samples=[sample("second", 150.0, "2024-01-30")])
    site.run(alert_runs.latency_alert_run)
    assert site.logged() == ["first", "second"]


def test_logs_alerts_oldest_first_in_batches_of_at_most_100(running):
    names = [f"{number * 7 % 250:03}" for number in range(250)]
    start = to_epoch_seconds("2024-01-29")
    samples = [
        sample(name, 150.0, start + seconds) for seconds, name in enumerate(names)
    ]
    running.deliver(raw_samples=samples[::-1])
    running.run(alert_runs.latency_alert_run)
    assert running.logged() == names
    assert max(map(len, running.log_batches())) == 100


def test_run_without_alerts_writes_nothing(running):
    running.deliver(raw_samples=[sample("usual", 100.0)])
    assert (
        rows_of(running.run(alert_runs.scheduled_alert_run, triggers=1), "sample_uri")
        == PRIOR_ALERT_URIS
    )
    assert running.state_files() == set()


@pytest.mark.parametrize(
    "job",
    [
        alert_runs.latency_alert_run,
        alert_runs.scheduled_alert_run,
        alert_runs.alert_merge_new,
    ],
)
def test_disabled_run_is_noop(running, job):
    running.deliver(raw_samples=[sample("spike", 150.0)])
    assert "spike" not in rows_of(running.run(job, enabled=False), "sample_uri")
    assert running.state_files() == set()


def test_failed_append_reports_error_and_logs_no_alerts(running, caplog):
    running.deliver(raw_samples=[sample("spike", 150.0)])
    running.state_dir.mkdir()
    (running.state_dir / "prior_alerts").write_text("a file in the way of the table")
    with pytest.raises(WriteError, match="prior_alerts"):
        running.run(alert_runs.latency_alert_run)
    assert "could not write" in caplog.text
    assert running.logged() == []


def test_scheduled_run_checks_latency_first_and_uses_configured_day_and_sigmas(running):
    running.deliver(
        raw_samples=[
            sample("fast", 130.0, "2024-02-09", THROUGHPUT),
            sample("slow", 130.0, "2024-02-10"),
            sample("inside the wider band", 115.0, "2024-02-10"),
            sample("before the window", 130.0, "2024-02-07"),
        ]
    )
    run_day = date(2024, 2, 10)
    alerts_df = running.run(
        alert_runs.scheduled_alert_run, run_day=run_day, latency_sigmas=20
    )
    assert rows_of(alerts_df, "sample_uri") == ["fast", *PRIOR_ALERT_URIS, "slow"]
    assert running.logged() == ["slow", "fast"]


def test_next_run_logs_alerts_stored_by_interrupted_run(running, monkeypatch):
    def raise_interrupted(store):
        raise InterruptedError

    running.deliver(
        raw_samples=[sample("slow", 150.0), sample("fast", 150.0, kind=THROUGHPUT)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AlertStore, "log_pending", raise_interrupted)
        running.run(alert_runs.scheduled_alert_run)
    assert rows_of(running.read("prior_alerts"), "sample_uri") == [
        *PRIOR_ALERT_URIS,
        "slow",
    ]
    assert running.logged() == []

    running.run(alert_runs.scheduled_alert_run, triggers=1)
    assert running.logged() == ["slow", "fast"]
    files_before = running.state_files()
    counts_df = running.run(alert_runs.alert_run_restart)
    assert rows_of(counts_df, "table_rows", "log_entries") == [(1, 1), (1, 1)]
    assert running.state_files() == files_before


def test_rules_apply_independently_with_defaults_and_deduplicate_alerts(running):
    rule = {"test": "ping", "metric": "Average Latency", "function_on": "True"}
    variants = [
        {},
        {"threshhold": 8},
        {"machine_type": "other"},
        {"function_on": "true"},
    ]
    running.deliver(
        alert_rules=[
            rule | {"rule_id": n} | variant for n, variant in enumerate(variants)
        ],
        raw_samples=[
            sample("mild", 106.0),
            sample("wild", 150.0),
            sample("wild", 150.0),
        ],
    )
    for _ in range(2):
        running.run(alert_runs.configured_alert_run)
    stored_rows = rows_of(
        running.read("rule_alerts"), "rule_id", "sample_uri", "limit_value"
    )
    assert stored_rows == [(0, "mild", 103), (0, "wild", 103), (1, "wild", 108)]


def test_raw_sample_takes_precedence_over_provider_duplicate(running):
    provider_rows = [
        sample(name, 150.0, provider="north") for name in ("both", "unusable", "theirs")
    ]
    running.deliver(
        raw_samples=[sample("both", 150.0), sample("unusable", None, time=0.0)],
        provider_samples=provider_rows,
    )
    running.run(alert_runs.multi_source_latency_alerts)
    assert rows_of(
        running.read("prior_alerts"), "sample_uri", "provider", "ip_type"
    ) == [
        ("both", None, "internal"),
        *((name, None, None) for name in PRIOR_ALERT_URIS),
        ("theirs", "north", "internal"),
    ]


def test_backfill_uses_point_in_time_baselines_and_is_idempotent(site):
    days = {
        "too early": "2023-12-09",
        "last day": "2024-01-09",
        "expired": "2024-01-10",
    }
    days |= {"stored": "2024-01-27", "between": "2024-01-28"}
    site.deliver(
        historic_latency=[
            entry("2023-12-10"),
            entry("2024-01-27"),
            entry("2024-01-30"),
        ],
        raw_samples=[sample(name, 150.0, day) for name, day in days.items()],
        prior_alerts=[alert("stored")],
    )
    alerts_df = site.run(alert_history.alert_backfill)
    assert rows_of(alerts_df, "sample_uri", "hist_entry_date", "already_stored") == [
        ("between", "2024-01-27", False),
        ("last day", "2023-12-10", False),
        ("stored", "2024-01-27", True),
    ]
    assert (
        rows_of(site.run(alert_history.alert_backfill), "already_stored") == [True] * 3
    )
    assert site.read("prior_alerts").count() == 3
