"""Input row builders for tests. All names and numbers are synthetic.

By default, rows belong to a single network path, have a baseline mean of 100 with a standard
deviation of 1, and are timestamped at noon on the day before the default run date, 2024-01-30.
"""

import json
from datetime import UTC, date, datetime

from driftwatch.series import KINDS, LATENCY, MetricKind

NOON = "2024-01-29 12:00"
PATH = {
    "sending_region": "ash-east1",
    "receiving_region": "elm-west1",
    "sending_zone": "ash-east1-a",
    "receiving_zone": "elm-west1-b",
    "machine_type": "q2-general-80",
    "ip_type": "internal",
}
SETUP = PATH | {
    "vm_1_gce_egress_bandwidth_tier": "base",
    "vm_1_gce_nic_type": "paravirt",
    "network_tier": "backbone",
    "vm_1_placement_group_style": "none",
    "vm_1_mtu": 1460,
    "sending_thread_count": "1",
}


def to_datetime(time: str | float) -> datetime:
    if isinstance(time, str):
        return datetime.fromisoformat(time).replace(tzinfo=UTC)
    return datetime.fromtimestamp(time, UTC)


def to_epoch_seconds(time: str | float) -> float:
    return to_datetime(time).timestamp() if isinstance(time, str) else time


def packed(**overrides: str | None) -> str:
    """Serialize the default path's labels. Overrides replace or add labels; None omits one."""
    labels = {
        "sending_zone": PATH["sending_zone"],
        "receiving_zone": PATH["receiving_zone"],
        "vm_1_machine_type": PATH["machine_type"],
        "ip_type": PATH["ip_type"],
        "sending_thread_count": "1",
    } | overrides
    return ",".join(
        f"|{key}:{value}|" for key, value in labels.items() if value is not None
    )


def sample(
    uri: str, value: float | None, time=NOON, kind: MetricKind = LATENCY, **overrides
) -> dict:
    return {
        "sample_uri": uri,
        "run_uri": "run",
        "test": kind.test,
        "metric": kind.metric,
        "value": value,
        "unit": kind.unit,
        "timestamp": to_epoch_seconds(time),
        "labels": packed(),
    } | overrides


def zone_pair_labels(source: str, target: str, **overrides: str) -> str:
    """Return the serialized labels for a path between two zones in the same region."""
    zones = {
        "sending_zone": f"ash-east1-{source}",
        "receiving_zone": f"ash-east1-{target}",
    }
    return packed(**zones, **overrides)


def daily(
    series: str, values: list, first_day: int = 1, kind: MetricKind = LATENCY
) -> list[dict]:
    """Build one sample per day in January from ``first_day``, using ``series`` as the IP type."""
    return [
        sample(
            f"{series} {day}",
            value,
            f"2024-01-{day:02}",
            kind,
            labels=packed(ip_type=series),
        )
        for day, value in enumerate(map(float, values), first_day)
    ]


def entry(day: str = "2024-01-28", kind: MetricKind = LATENCY, **overrides) -> dict:
    return {
        **PATH,
        "entry_date": date.fromisoformat(day),
        "sending_thread_count": "1",
        "test": kind.test,
        "metric": kind.metric,
        "hist_avg": 100.0,
        "std_dev": 1.0,
        "hist_range_days": 10,
    } | overrides


def alert(
    uri: str, time="2024-01-27 12:00", kind: MetricKind = LATENCY, **overrides
) -> dict:
    return {
        "s_reg": PATH["sending_region"],
        "r_reg": PATH["receiving_region"],
        "s_zone": PATH["sending_zone"],
        "r_zone": PATH["receiving_zone"],
        "hist_avg": 100.0,
        "threshhold": 104.0,
        "sample_value": 110.0,
        "alert": True,
        "test": kind.test,
        "metric": kind.metric,
        "hist_entry_date": "2024-01-20",
        "std_dev": 1.0,
        "run_uri": "run",
        "sample_uri": uri,
        "sample_timestamp": to_epoch_seconds(time),
    } | overrides


def make_seed_tables() -> dict[str, list[dict]]:
    """Build seed tables with one baseline entry and one prior alert per metric kind."""
    baselines = {kind.baseline_table: [entry(kind=kind)] for kind in KINDS}
    return baselines | {
        "prior_alerts": [alert(f"old-{kind.name}", kind=kind) for kind in KINDS]
    }


def wide_sample(uri: str, value: float | None, time=NOON, **overrides) -> dict:
    return {
        **SETUP,
        "sample_uri": uri,
        "run_uri": "run",
        "test": "iperf",
        "metric": "Throughput",
        "value": value,
        "unit": "Mbits/sec",
        "date_time": to_datetime(time),
    } | overrides


def generic_alert(uri: str, time="2024-01-10", **overrides) -> dict:
    return wide_sample(uri, None) | {"sample_date": to_datetime(time)} | overrides


def make_result_lines(
    file_path: str, *bodies: dict | str, time="2024-01-30 06:00"
) -> list[dict]:
    """Build one row per line of a result file."""
    return [
        {
            "file_path": file_path,
            "line_no": line_no,
            "uploaded_at": to_datetime(time),
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for line_no, body in enumerate(bodies, 1)
    ]
