"""The malformed lines in these tests are synthetic and deliberately corrupted."""

import json
from random import Random

import pytest

from driftwatch.jobs import JOBS
from driftwatch.sources.result_lines import (
    REQUIRED_STRING_FIELDS,
    SAMPLE_FIELDS,
    parse_lines,
)
from driftwatch.sources.schemas import INPUT_TABLES
from tests.rows import NOON, to_datetime, sample, make_result_lines
from tests.sites import make_dataframe

VALID_SAMPLE = sample("s", 1.5, labels='|note:"ü" \\ \t|')
VALID_LINE = json.dumps(VALID_SAMPLE)
# Suffixes that would parse as valid JSON if the line were wrapped in an array inside an object.
JSON_INJECTION_SUFFIXES = (
    '],"x":[1',
    '],"end":true} junk',
    f',null],"values":[{VALID_LINE}',
    ",{}]} junk",
)


def parse(spark, bodies: list) -> list:
    lines_df = make_dataframe(
        spark, make_result_lines("f", *bodies), INPUT_TABLES["result_lines"]
    )
    return parse_lines(lines_df).orderBy("line_no").collect()


def test_invalid_lines_report_rejection_reason(spark):
    non_object_lines = [
        "null",
        "7",
        "\t",
        f"[{VALID_LINE}]",
        VALID_LINE[:-1],
        VALID_LINE + "}",
        VALID_LINE + "]",
        VALID_LINE + " x",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f'{VALID_LINE},"more":1',
        *(VALID_LINE + suffix for suffix in JSON_INJECTION_SUFFIXES),
        VALID_LINE[:-1] + ",}",
        VALID_LINE.replace("1.5", "NaN"),
        VALID_LINE.replace("1.5", "01.5"),
        VALID_LINE.replace('"s"', "'s'"),
    ]
    cases = [(body, "not a JSON object") for body in non_object_lines] + [
        (VALID_SAMPLE | {"value": "1.5"}, "value has the wrong type"),
        (VALID_SAMPLE | {"value": "NaN"}, "value has the wrong type"),
        (VALID_SAMPLE | {"value": ""}, "value has the wrong type"),
        (VALID_SAMPLE | {"timestamp": True}, "timestamp has the wrong type"),
        (VALID_SAMPLE | {"sample_uri": 17}, "sample_uri has the wrong type"),
        (VALID_SAMPLE | {"labels": {"a": 1}}, "labels has the wrong type"),
        (VALID_SAMPLE | {"unit": False}, "unit has the wrong type"),
        (VALID_LINE.replace('"ms"', "1e999"), "unit has the wrong type"),
        (VALID_SAMPLE | {"timestamp": None}, "timestamp is absent"),
        (VALID_SAMPLE | {"metric": ""}, "metric is absent or empty"),
    ]
    parsed = parse(spark, [body for body, _ in cases])
    assert [row.reason for row in parsed] == [reason for _, reason in cases]
    assert {row.status for row in parsed} == {"invalid"}


def test_valid_lines_preserve_field_values(spark):
    samples = [
        VALID_SAMPLE,
        VALID_SAMPLE
        | {"sample_uri": "17", "run_uri": "true", "unit": "", "labels": '{"a":1}'},
        VALID_SAMPLE | {"value": None, "unit": None, "timestamp": 0},
        VALID_SAMPLE | {"value": 10**30, "error": [1], "end": {}},
    ]
    parsed = parse(spark, ["", "   ", *samples])
    assert [row.status for row in parsed] == ["blank"] * 2 + ["valid"] * len(samples)
    samples[-1]["value"] = 1e30
    for row, expected in zip(parsed[2:], samples):
        assert [row[name] for name in SAMPLE_FIELDS] == [
            expected[name] for name in SAMPLE_FIELDS
        ]


def test_validation_matches_strict_parser_on_fuzzed_lines(spark):
    def is_valid(body: str) -> bool:
        try:
            record = json.loads(body)
        except ValueError:
            return False
        return (
            isinstance(record, dict)
            and all(
                record.get(name) and type(record[name]) is str
                for name in REQUIRED_STRING_FIELDS
            )
            and type(record.get("timestamp")) in (int, float)
            and type(record.get("value")) in (int, float, type(None))
            and all(
                isinstance(record.get(name), str | None) for name in ("unit", "labels")
            )
        )

    rng = Random(3)
    original_line = json.dumps(
        VALID_SAMPLE | {"sample_uri": "12", "more": [1, {"a": None}]}
    )
    bodies = []
    for _ in range(4000):
        body = original_line
        for _ in range(rng.choice((1, 1, 2))):
            position = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", "", *'{}[]",:\\ 0e-\n'])
            body = body[:position] + replacement + body[position + rng.randrange(2) :]
        bodies.append(body)

    valid_flags = [row.status == "valid" for row in parse(spark, bodies)]
    assert [
        body for body, valid in zip(bodies, valid_flags) if valid != is_valid(body)
    ] == []


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        ("result_file_import", "quarantined_lines"),
        ("stream_result_import", "streamed_invalid_lines"),
        ("alert_log_reconcile", "quarantined_log_entries"),
    ],
)
def test_quarantines_trailing_content_but_accepts_nested_arrays(site, job, quarantine):
    log_entry = {"message": "Benchmark Alert", "labels": VALID_SAMPLE}
    line = json.dumps(
        (log_entry if "log" in job else VALID_SAMPLE) | {"more": [[{"a": [{}]}]]}
    )
    bodies = [line, *(line + suffix for suffix in JSON_INJECTION_SUFFIXES)]
    site.deliver(
        raw_samples=[],
        result_lines=make_result_lines("file", *bodies),
        alert_log=[
            (index, to_datetime(NOON), body) for index, body in enumerate(bodies)
        ],
    )
    assert site.run(JOBS[job]).count() == 1
    assert site.read(quarantine).count() == len(JSON_INJECTION_SUFFIXES)
