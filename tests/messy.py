"""Small synthetic input tables with a wide range of dirty and deliberately corrupted data.

The data is skewed: one series holds a third of the samples, and one sample has hundreds of
duplicates.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, permutations, product
from random import Random

from driftwatch.series import KINDS, LATENCY, MetricKind
from tests import rows

DAY = 86_400
START = rows.to_epoch_seconds("2023-12-19")
DAYS = 44
MISSING = (None, math.nan, math.inf, -math.inf)
ZONES = ("ash-east1-a", "ash-east1-b", "öak-north1-a")
NEW_ZONE = "ash-east1-c"
EDGE_CASE_TIMESTAMPS = (
    0.0,
    -1.0,
    math.nan,
    math.inf,
    START * 1000,
    rows.to_epoch_seconds("2099-12-31 23:00"),
    rows.to_epoch_seconds("2024-01-28") - 3e-7,
    rows.to_epoch_seconds("2024-01-28") - 1e-6,
    rows.to_epoch_seconds("2024-01-31") - 1e-6,
    rows.to_epoch_seconds("2024-01-31"),
)


@dataclass(frozen=True)
class Series:
    number: int
    kind: MetricKind
    sender: str
    receiver: str
    ip_type: str

    @property
    def level(self) -> float:
        return 50.1 + 10 * self.number

    @property
    def noise(self) -> float:
        return (0.002, 0.02, 0.004, 0.002, 0.0)[self.number % 5]

    def labels(self, **extra_labels: str) -> str:
        zone_labels = {"sending_zone": self.sender, "receiving_zone": self.receiver}
        vm_labels = {"vm_1_zone": self.sender, "vm_2_zone": self.receiver}
        return rows.packed(
            **zone_labels, **vm_labels, ip_type=self.ip_type, **extra_labels
        )

    def columns(self) -> dict:
        return {
            "sending_zone": self.sender,
            "receiving_zone": self.receiver,
            "sending_region": self.sender[:-2],
            "receiving_region": self.receiver[:-2],
            "ip_type": self.ip_type,
        }


def generate_messy_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    series_keys = product(permutations(ZONES, 2), ("internal", ""), KINDS)
    all_series = [
        Series(n, kind, *zones, ip_type)
        for n, (zones, ip_type, kind) in enumerate(series_keys)
    ]
    samples = [
        (series, row) for series in all_series for row in _generate_samples(series, rng)
    ]
    raw_rows = [_corrupt_row(row, rng) for _, row in samples]
    alerts = list(_generate_alerts(samples, rng))
    new_zone_row = rows.sample(
        "newcomer", 1e5, labels=replace(all_series[2], sender=NEW_ZONE).labels()
    )
    tables = {
        "raw_samples": [
            *raw_rows,
            *rng.sample(raw_rows, 200),
            *[raw_rows[1000]] * 300,
            new_zone_row,
        ],
        "provider_samples": list(_generate_provider_samples(raw_rows, rng)),
        "result_lines": list(_generate_result_lines(raw_rows, rng)),
        "prior_alerts": alerts,
        "alert_log": list(_log(alerts, rng)),
        "alert_reviews": list(_generate_reviews(alerts, rng)),
        "alert_rules": list(_generate_rules()),
        "wide_samples": list(_generate_wide_samples(rng)),
        "prior_generic_alerts": [
            *[rows.generic_alert("generic-1", "2024-01-27")] * 2,
            rows.generic_alert("generic-2", "2024-01-20", test="netperf"),
        ],
    }
    for kind in KINDS:
        baseline_series = [
            series
            for series in all_series[:-3]
            if series.kind is kind or series.number < 2
        ]
        tables[kind.baseline_table] = [
            row
            for series in baseline_series
            for row in _generate_baseline_entries(series, rng)
        ]
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _generate_samples(series: Series, rng: Random) -> Iterator[dict]:
    regression_factor = 1.6 if series.kind is LATENCY else 0.6
    for day in range(DAYS - 15 if series.number == 7 else DAYS):
        for sample_index in range(
            24 if series.number == 0 else rng.choice((0, 2, 3, 3))
        ):
            factor = rng.gauss(1, series.noise)
            if day in (20, 41) or series.number % 6 == 3 and day > 35:
                factor *= regression_factor
            elif series.noise and rng.random() < (0.6 if day == 42 else 0.08):
                factor *= rng.choice((0.5, 0.97, 1.3, 8))
            yield rows.sample(
                f"s{series.number}-{day}-{sample_index}",
                series.level * factor,
                START
                + day * DAY
                + sample_index // 2 * 1800
                + rng.choice((0, 0.25, 901.000001)),
                series.kind,
                run_uri=f"run-{day}-{series.sender}",
                labels=series.labels(
                    vm_1_mtu=rng.choice(("1460", "0576", "", "jumbo", "9" * 19)),
                    image="nightly" if abs(factor - 1) > 0.2 else "stable",
                ),
            )


def _corrupt_row(row: dict, rng: Random) -> dict:
    labels = row["labels"]
    corruptions = {
        "value": (*MISSING, 0.0, -1.0),
        "timestamp": EDGE_CASE_TIMESTAMPS,
        "unit": (None, "us"),
        "test": (row["test"].upper(), ""),
        "metric": (row["metric"] + " ", "End to End Runtime"),
        "labels": (
            None,
            "",
            labels[:70],
            labels[1:],
            labels.replace("|,|", "|"),
            labels.replace("-", "", 2),
            labels.replace("|sending_thread_count:1", "|sending_thread_count:01"),
            f"|ip_type:Internal|,{labels}",
            f"|note:two\nlines, with: marks|,|:keyless|,|my_ip_type:x|,{labels},|image:again|",
        ),
    }
    return row | {
        name: rng.choice(values)
        for name, values in corruptions.items()
        if rng.random() < 0.025
    }


def _generate_baseline_entries(series: Series, rng: Random) -> Iterator[dict]:
    days = {4: range(5), 5: range(30, DAYS), 6: (0, 40)}.get(series.number, range(DAYS))
    dates = [str(rows.to_datetime(START + day * DAY).date()) for day in days]
    if series.number == 8:
        dates += ["1970-01-01", "9999-12-31"]
    for day, range_days in product(dates, (10, 30)):
        for _ in range(rng.choice((0, 1, 1, 1, 2))):
            stats = {
                "hist_avg": series.level * rng.choice((1, 1, 1.001)),
                "std_dev": series.level * series.noise * rng.uniform(1, 1.2),
            }
            if rng.random() < 0.1:
                stats[rng.choice(list(stats))] = rng.choice(MISSING)
            row = rows.entry(day, series.kind, hist_range_days=range_days, **stats)
            yield from [row | series.columns()] * rng.choice((1, 1, 2))
    yield rows.entry(kind=series.kind, **series.columns(), machine_type=None)


def _generate_alerts(samples: list[tuple[Series, dict]], rng: Random) -> Iterator[dict]:
    for series, row in samples:
        if (
            abs(row["value"] / series.level - 1) < 0.2
            or row["timestamp"] > START + 40 * DAY
        ):
            continue
        for _ in range(rng.choice((0, 1, 1, 2))):
            entry_date = str(
                rows.to_datetime(row["timestamp"] + rng.choice((-DAY, 0, DAY))).date()
            )
            alert = rows.alert(
                row["sample_uri"] + rng.choice(("",) * 9 + ("-gone",)),
                rng.choice((row["timestamp"],) * 30 + (0.0, math.nan, math.inf)),
                series.kind,
                s_zone=series.sender,
                r_zone=series.receiver,
                run_uri=row["run_uri"],
                hist_avg=series.level,
                sample_value=rng.choice((row["value"],) * 20 + (None, math.nan)),
                hist_entry_date=rng.choice(
                    (entry_date,) * 9 + (None, "2024-02-30", "2024-2-1")
                ),
                labels=rng.choice((row["labels"], None, '|note:"quoted" \\ ü|')),
            )
            yield from [alert] * rng.choice((1, 1, 1, 3))


def _generate_provider_samples(raw_rows: list[dict], rng: Random) -> Iterator[dict]:
    for row in rng.sample(
        [row for row in raw_rows if row["test"] == LATENCY.test], 900
    ):
        overrides = {
            "sample_uri": row["sample_uri"] + rng.choice(("", "-provided")),
            "provider": rng.choice(("north", "south", None)),
            "value": rng.choice((row["value"], rng.uniform(300, 400))),
        }
        yield from [row | overrides] * rng.choice((1, 1, 2))


def _generate_result_lines(raw_rows: list[dict], rng: Random) -> Iterator[dict]:
    recent_rows = [
        row
        for row in raw_rows
        if START + 36 * DAY < row["timestamp"] < math.inf
        and math.isfinite(row["value"] or 0)
    ]
    for file_index, batch in enumerate(batched(rng.choices(recent_rows, k=600), 5)):
        if file_index % 4:
            batch = [row | {"sample_uri": row["sample_uri"] + "-new"} for row in batch]
        first, *rest = batch
        edge_case_lines = (
            "",
            "  ",
            "[]",
            json.dumps(first)[:-9],
            json.dumps(first) + "}",
            first | {"value": "1.5"},
            first | {"run_uri": 7},
            first | {"test": ""},
            first | {"value": 12, "run_uri": "12e3", "more": {"value": []}},
        )
        uploaded_at = START + rng.randrange(38, 43) * DAY
        yield from rows.make_result_lines(
            f"runs/{file_index}.json",
            rng.choice(edge_case_lines),
            *rest,
            time=uploaded_at,
        )


def _log(alerts: list[dict], rng: Random) -> Iterator[dict]:
    for entry_id, alert in enumerate(rng.choices(alerts, k=len(alerts))):
        key = {name: alert[name] for name in ("sample_uri", "test", "metric")}
        valid_payload = json.dumps({"message": "Benchmark Alert", "labels": key})
        corrupt_payloads = (
            valid_payload[:-1],
            valid_payload.replace("Alert", "Notice"),
            valid_payload.replace(key["sample_uri"], "never-stored"),
            json.dumps({"message": "Benchmark Alert", "labels": key | {"test": 1}}),
            json.dumps({"message": "Benchmark Alert", "labels": json.dumps(key)}),
        )
        payload = rng.choice((valid_payload,) * 15 + corrupt_payloads)
        yield {
            "entry_id": entry_id,
            "logged_at": rows.to_datetime(START + entry_id),
            "payload": payload,
        }


def _generate_reviews(alerts: list[dict], rng: Random) -> Iterator[dict]:
    for review_id, alert in enumerate(rng.choices(alerts, k=len(alerts))):
        yield {
            "review_id": review_id,
            "sample_uri": alert["sample_uri"],
            "reviewed_at": rows.to_datetime(START + rng.randrange(3)),
            "is_real": rng.choice((0, 0, 1, 1, 2, None)),
        }


def _generate_rules() -> Iterator[dict]:
    variants = (
        {},
        {},
        {"threshhold": 1, "percentage_threshhold": 0.5, "hist_range_days": 30},
        {"percentage_threshhold": math.nan, "machine_type": rows.PATH["machine_type"]},
        {"machine_type": "other"},
        {"function_on": "true"},
        {"function_on": None},
    )
    for rule_id, (kind, variant) in enumerate(product(KINDS, variants)):
        rule = {
            "rule_id": rule_id,
            "test": kind.test,
            "metric": kind.metric,
            "function_on": "True",
        }
        yield rule | variant


def _generate_wide_samples(rng: Random) -> Iterator[dict]:
    dimensions = {
        "vm_1_mtu": (1460, 576, 8896, None),
        "machine_type": (rows.PATH["machine_type"], "unmarked", None),
        "test": ("iperf", "netperf"),
        "unit": ("Mbits/sec", None),
    }
    for series_index, dimension_values in enumerate(product(*dimensions.values())):
        level = 900.1 + series_index
        noise = (0.0, 0.01, 0.1)[series_index % 3]
        for sample_index in range(
            600 if series_index == 1 else rng.choice((1, 3, 40, 60))
        ):
            factor = rng.gauss(1, noise) * rng.choice((1,) * 9 + (2 if noise else 1,))
            row = rows.wide_sample(
                f"w{series_index}-{sample_index}",
                rng.choice((level * factor,) * 40 + MISSING),
                START + rng.randrange(40, 2 * DAYS) * DAY / 2,
                metric=rng.choice(("Throughput",) * 19 + ("TCP_RR_Latency_p99",)),
                **dict(zip(dimensions, dimension_values)),
            )
            yield from [row] * rng.choice((1, 1, 1, 3))
