"""Baseline entries: making them from samples, and choosing the one that a sample is judged by.

An entry is ``series``, ``entry_date``, ``hist_range_days``, ``hist_avg`` and ``std_dev``. It sums
up the days before its date, so that no sample is part of the baseline of its own day.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.days import ALL_DAYS, DateRange
from driftwatch.functions import moments
from driftwatch.functions.kinds import is_kind
from driftwatch.functions.numbers import finite_or_null
from driftwatch.functions.times import PLAUSIBLE_DAYS, dates_between
from driftwatch.operators.groups import aggregate_by
from driftwatch.operators.joins import lookup_join
from driftwatch.series import LATENCY, SERIES_COLUMNS, MetricKind
from driftwatch.sources.scratch import stage

HAS_BASELINE = "hist_avg IS NOT NULL AND std_dev IS NOT NULL"
_RANKING_COLUMNS = ("entry_date", "hist_avg", "std_dev")


def to_baseline_entries(table: DataFrame, kind: MetricKind) -> DataFrame:
    """The rows of the baseline table of ``kind`` as entries, with NaN and infinities as null."""
    if kind is LATENCY:
        table = table.withColumn("sending_thread_count", F.lit(None).cast("string"))
    return table.select(
        F.struct(*SERIES_COLUMNS).alias("series"),
        "entry_date",
        "hist_range_days",
        finite_or_null("hist_avg"),
        finite_or_null("std_dev"),
    )


def table_rows(entries: DataFrame, kind: MetricKind) -> DataFrame:
    """The reverse of `table_entries`: entries in the columns of the baseline table of ``kind``."""
    rows = entries.select(
        "entry_date", "series.*", "hist_avg", "std_dev", "hist_range_days"
    )
    return rows.drop("sending_thread_count") if kind is LATENCY else rows


def union_baseline_entries(tables: Mapping[MetricKind, DataFrame]) -> DataFrame:
    """The entries of several baseline tables, each limited to its own kind."""
    parts = (
        to_baseline_entries(table.filter(is_kind(kind)), kind)
        for kind, table in tables.items()
    )
    return reduce(DataFrame.unionByName, parts)


def get_latest_entries(
    entries: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Per key, the entry with the latest date; ties go to the greater mean, then deviation."""
    newest = F.max(
        F.struct(*(name for name in _RANKING_COLUMNS if name not in keys))
    ).alias("newest")
    return (
        aggregate_by(entries, keys, newest, *totals)
        .select("*", "newest.*")
        .drop("newest")
    )


def current_entries(
    entries: DataFrame, oldest: date, keys: Sequence[str] = ("series",)
) -> DataFrame:
    """Per key, the newest entry dated ``oldest`` or later, even if it lacks a number."""
    return get_latest_entries(entries.filter(F.col("entry_date") >= oldest), keys)


def join_entries_as_of(
    samples: DataFrame,
    entries: DataFrame,
    max_age_days: int,
    days: DateRange = ALL_DAYS,
    judged_on: Column | None = None,
) -> DataFrame:
    """An as-of join: add the newest entry dated 0 to ``max_age_days`` before a sample's ``day``.

    The entry's columns are null where there is none. ``first_entry_date`` is the date of the
    series' oldest entry. Naming the ``days`` of the samples spares reading entries of other dates.
    With ``judged_on``, an array of dates, a sample gets a row with each of them as its ``day``.
    """
    if days.first:
        entries = entries.filter(
            F.col("entry_date") >= days.first - timedelta(max_age_days)
        )
    if days.last:
        entries = entries.filter(F.col("entry_date") <= days.last)
    # Staged, the calendars have a known size: if they can be broadcast, no sample is shuffled.
    joined = lookup_join(
        samples, stage(_build_as_of_lookup(entries)), ["series"], "left"
    )
    if judged_on is not None:
        joined = joined.withColumn("day", F.explode(judged_on))

    place = F.expr("get(places, least(date_diff(day, first_day), size(places) - 1))")
    in_force = F.when(
        F.date_diff("day", F.get("entry_date", place)) <= max_age_days, place
    )
    # A generator keeps the lookup from being copied into every filter on the entry, which would
    # make the join's generated code too long for the JVM to compile.
    return (
        joined.withColumn("place", F.explode(F.array(in_force)))
        .withColumn("first_entry_date", F.get("entry_date", 0))
        .withColumns({name: F.get(name, "place") for name in _RANKING_COLUMNS})
        .drop("first_day", "places", "place")
    )


def _build_as_of_lookup(entries: DataFrame) -> DataFrame:
    """One row per series, with an array per column of its entries: one per date, oldest first.

    ``places`` tells for each day from ``first_day`` on which of them is newest, so a sample finds
    its entry without a search. The calendar bounds all arrays, however often entries were stored.
    """

    def plausible(day: Column) -> Column:
        return F.least(
            F.greatest(day, F.lit(PLAUSIBLE_DAYS.first)), F.lit(PLAUSIBLE_DAYS.last) + 1
        )

    def until_next(entry_date: Column, place: Column) -> Column:
        next_date = F.get("entries.entry_date", place + 1)
        gap = F.date_diff(plausible(next_date), plausible(entry_date))
        return F.array_repeat(place, F.when(next_date.isNull(), 1).otherwise(gap))

    oldest_first = F.sort_array(F.collect_list(F.struct(*_RANKING_COLUMNS))).alias(
        "entries"
    )
    one_per_date = get_latest_entries(entries, ("series", "entry_date"))
    return aggregate_by(one_per_date, ["series"], oldest_first).select(
        "series",
        *(f"entries.{name}" for name in _RANKING_COLUMNS),
        plausible(F.get("entries.entry_date", 0)).alias("first_day"),
        F.flatten(F.transform("entries.entry_date", until_next)).alias("places"),
    )


def trailing_moments(
    samples: DataFrame, ranges: Sequence[int], entry_dates: DateRange = ALL_DAYS
) -> DataFrame:
    """Per series, entry date and range, the ``moments`` of the samples of the days before.

    Samples are summed up per day first. Only those summaries are handed to the dates that they
    feed, and that happens after the last shuffle.
    """
    daily = (
        samples.groupBy("series", "day").agg(moments.summarize()).repartition("series")
    )
    fed = dates_between(
        F.date_add("day", 1), F.date_add("day", F.col("range")), entry_dates
    )
    return (
        daily.withColumn("range", F.explode(F.lit(list(ranges))))
        .withColumn("entry_date", F.explode(fed))
        .groupBy(
            "series", "entry_date", F.col("range").cast("long").alias("hist_range_days")
        )
        .agg(moments.merge())
    )


def entries_for_day(history: DataFrame, entry_date: date, range_days: int) -> DataFrame:
    """One entry per series from ``history``, the samples of the days before ``entry_date``."""
    return (
        history.groupBy("series")
        .agg(moments.summarize())
        .select(
            "series",
            F.lit(entry_date).alias("entry_date"),
            F.lit(range_days).cast("long").alias("hist_range_days"),
            *moments.baseline_columns(),
        )
    )
