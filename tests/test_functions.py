import math
import statistics
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions import moments
from driftwatch.functions.labels import label, extract_region
from driftwatch.functions.limits import Limits
from driftwatch.functions.numbers import finite_or_null, format_decimal, round_to
from driftwatch.functions.times import (
    epoch_to_timestamp,
    parse_iso_date,
    format_utc_timestamp,
)
from driftwatch.operators.samples import explode_labels, get_valid_samples
from driftwatch.sources import schemas
from tests.compare import rows_of
from tests.rows import to_epoch_seconds, sample
from tests.sites import make_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each input to the result of an expression over column ``x``."""

    def evaluate_expression(expression, inputs, data_type: str = "double") -> dict:
        df = make_dataframe(spark, [(x,) for x in inputs], f"x {data_type}")
        return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))

    return evaluate_expression


def test_extracts_zone_and_region_from_edge_case_labels(evaluate):
    expected = {
        "|zone:ash-east1-b|,|ip:x|": ("ash-east1-b", "ash-east1"),
        "|ip:x|zone:ash-east1-b|": ("ash-east1-b", "ash-east1"),
        "|zone:ash-east1-b|,|zone:elm-west1-a|": ("ash-east1-b", "ash-east1"),
        "|zone:local|,|x:a-b-c|": ("local", "local|,|x:a-b"),
        "|zone:local|,|x:a-b-c": ("local", None),
        "|zone:a\n-b-c|": ("a\n-b-c", "a\n-b"),
        "|zone:--|": ("--", "-"),
        "|zone:|": ("", None),
        "zone:ash-east1-b|": (None, None),
        "|my_zone:ash-east1-b|": (None, None),
        "|Zone:ash-east1-b|": (None, None),
        "|zone:ash-east1-b": (None, None),
        "": (None, None),
        None: (None, None),
    }
    zone = label("zone", "x")
    assert (
        evaluate(F.struct(zone, extract_region("zone", zone, "x")), expected, "string")
        == expected
    )


def test_label_parsing_matches_python_reference_on_random_input(spark):
    def parse_label(text: str, key: str) -> str | None:
        value, terminator, _ = text.partition(f"|{key}:")[2].partition("|")
        return value if terminator else None

    def parse_region(text: str) -> str | None:
        parts = text.partition("|k:")[2].split("-", 2)
        return "-".join(parts[:2]) if len(parts) == 3 and "|" in parts[2] else None

    rng = Random(1)
    tokens = ["|", "|", "|k:", "|ü:", "k", ":", ",", "-", "-", "\n", "𝄞"]
    texts = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)}
    )
    df = make_dataframe(
        spark, [(text, text) for text in texts], "text string, labels string"
    )

    assert rows_of(df, "text", label("k"), extract_region("k", label("k"))) == [
        (text, parse_label(text, "k"), parse_region(text)) for text in texts
    ]
    assert rows_of(explode_labels(df), "text", "label_key", "label_value") == sorted(
        (text, key, parse_label(text, key))
        for text in texts
        for key in {segment.partition(":")[0] for segment in text.split("|")}
        if key and parse_label(text, key) is not None
    )


def test_epoch_to_timestamp_rounds_to_microseconds_and_nulls_out_of_range_values(
    evaluate,
):
    expected = {
        1600000000.9999996: 1600000001000000,
        946684800.0: 946684800000000,
        946684799.9: None,
        4102444800.0: None,
        1.7e12: None,
        math.nan: None,
    }
    assert evaluate(F.unix_micros(epoch_to_timestamp("x")), expected) == expected


def test_formats_timestamps_in_utc_without_trailing_zeros(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    times = [
        "2024-01-14 11:19:46.59",
        "2024-03-10 02:30:00",
        "2024-01-01 00:00:00.000001",
    ]
    formatted = evaluate(
        format_utc_timestamp(epoch_to_timestamp("x")),
        list(map(to_epoch_seconds, times)),
    )
    assert list(formatted.values()) == [f"{time}+00" for time in times]


def test_parse_iso_date_accepts_only_valid_yyyy_mm_dd_dates(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-1",
        "2024-02-01 ",
        "2024-02-01\n",
        "2024",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert evaluate(parse_iso_date("x"), expected, "string") == expected


def test_date_range_bounds_are_inclusive_after_rounding(spark):
    times = {
        "before": to_epoch_seconds("2024-01-27 23:59:59.999999"),
        "rounded in": to_epoch_seconds("2024-01-28") - 3e-7,
        "first": to_epoch_seconds("2024-01-28"),
        "last": to_epoch_seconds("2024-01-30 23:59:59.999999"),
        "rounded out": to_epoch_seconds("2024-01-31") - 3e-7,
        "after": to_epoch_seconds("2024-01-31"),
    }
    raw_df = make_dataframe(
        spark,
        [sample(name, 1.0, time) for name, time in times.items()],
        schemas.SAMPLES,
    )
    in_range_df = get_valid_samples(raw_df, DateRange.ending(date(2024, 1, 30), 3))
    assert rows_of(in_range_df, "sample_uri") == ["first", "last", "rounded in"]


def test_round_to_uses_binary_value_and_rounds_half_away_from_zero(evaluate):
    expected = {1.005: 1.0, 0.285: 0.28, 0.125: 0.13, -0.125: -0.13, None: None}
    assert evaluate(round_to(F.col("x"), 2), expected) == expected


def test_formats_numbers_as_plain_decimals(evaluate):
    expected = {
        100.0: "100",
        10.5: "10.5",
        12345678.9: "12345678.9",
        1e-5: "0.00001",
        -0.5: "-0.5",
    }
    assert evaluate(format_decimal(F.col("x"), 5), expected) == expected


def test_nan_and_infinities_become_null(evaluate):
    expected = {0.0: 0.0, -1.0: -1.0, math.nan: None, math.inf: None, -math.inf: None}
    assert evaluate(finite_or_null("x"), expected) == expected


def test_limits_are_strict_and_require_both_sigma_and_margin_conditions(spark):
    expected = {
        106: "spike",
        105: None,
        103: None,
        98: None,
        97: "dip",
        95: None,
        90: "drop",
    }
    rows = [(value, 100, 2) for value in expected] + [(999, None, 2), (1, 100, None)]
    limits = Limits(sigmas=1, margin=0.05)
    anomaly_type = (
        F.when(limits.spike(), "spike")
        .when(limits.small_dip(), "dip")
        .when(limits.drop(), "drop")
    )
    df = make_dataframe(spark, rows, "value double, hist_avg double, std_dev double")
    assert dict(rows_of(df, "value", anomaly_type)) == expected | {999: None, 1: None}


def test_merged_partial_aggregates_match_overall_statistics(spark):
    rng = Random(2)
    groups = {
        "far from zero": [1e8 + rng.random() for _ in range(200)],
        "spiky": [rng.choice((1.0, 1.5, 1e9)) for _ in range(200)],
        "constant": [0.1] * 77,
        "single": [3.0],
        "overflowing": [1e300, *[1.0] * 50],
    }
    rows = [
        (name, rng.randrange(9), value) for name in groups for value in groups[name]
    ]
    df = make_dataframe(
        spark, [*rows, ("single", 9, None)], "name string, part int, value double"
    )
    partials_df = df.groupBy("name", "part").agg(moments.summarize())
    merged_df = partials_df.groupBy("name").agg(moments.merge())
    actual = {
        name: stats
        for name, *stats in rows_of(merged_df, "name", *moments.baseline_columns())
    }

    assert actual.pop("constant") == [0.1, 0.0]
    assert actual.pop("single") == [3.0, None]
    assert actual.pop("overflowing")[1] == math.inf
    for name, stats in actual.items():
        expected = [statistics.mean(groups[name]), statistics.stdev(groups[name])]
        assert stats == pytest.approx(expected, rel=1e-7)
