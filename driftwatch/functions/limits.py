"""Control limits around a baseline, and predicates that detect breaches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.functions.kinds import by_kind, is_latency
from driftwatch.functions.numbers import format_decimal
from driftwatch.settings import Settings


class Limits:
    """Evaluates ``value`` against two bands around ``hist_avg``.

    The sigma band extends ``sigmas`` times ``std_dev`` on each side, and the percentage band
    ``margin`` times the mean. No predicate is true if any of these inputs is null.
    """

    def __init__(self, sigmas: Column | float, margin: Column | float):
        mean = F.col("hist_avg")
        sigma_delta = F.col("std_dev") * sigmas
        margin_delta = mean * margin
        self.sigmas = F.lit(sigmas)
        self.margin = F.lit(margin)
        self.value = F.col("value")
        self.upper = mean + sigma_delta
        self.lower = mean - sigma_delta
        self.upper_margin = mean + margin_delta
        self.lower_margin = mean - margin_delta

    @classmethod
    def per_kind(cls, settings: Settings) -> Limits:
        """Build limits from the configured latency and throughput thresholds."""
        return cls(
            by_kind(settings.latency_sigmas, settings.throughput_sigmas),
            by_kind(settings.latency_margin, settings.throughput_margin),
        )

    def bounds(self) -> list[Column]:
        """Return the bounds of both bands, aliased to their report column names."""
        return [
            self.upper.alias("upper_bound"),
            self.lower.alias("lower_bound"),
            self.upper_margin.alias("upper_bound_percentage"),
            self.lower_margin.alias("lower_bound_percentage"),
        ]

    def spike(self) -> Column:
        """Check whether the value is above both bands."""
        return (self.value > self.upper) & (self.value > self.upper_margin)

    def small_dip(self) -> Column:
        """Check whether the value is below the sigma band but inside the percentage band."""
        return (self.value < self.lower) & (self.value > self.lower_margin)

    def drop(self) -> Column:
        """Check whether the value is below both bands."""
        return (self.value < self.lower) & (self.value < self.lower_margin)

    def alerting(self) -> Column:
        """Apply the standard rule: alert on spikes and small throughput dips, but not on drops."""
        return self.spike() | (~is_latency() & self.small_dip())

    def degraded(self) -> Column:
        """Check for degradation beyond both bands: a latency spike or a throughput drop."""
        return by_kind(self.spike(), self.drop())

    def side(self) -> Column:
        """Return ``above`` or ``below`` for a value that breaches the limits."""
        return F.when(self.spike(), "above").otherwise("below")

    def side_limit(self) -> Column:
        """Return the bound of the sigma band that corresponds to `side`."""
        return F.when(self.spike(), self.upper).otherwise(self.lower)

    def over_upper(self, then: object, otherwise: object) -> Column:
        """Select a value using only the upper sigma bound, to match stored alert messages."""
        return F.when(self.value > self.upper, then).otherwise(otherwise)


def condition_text(value: Column, sigmas: Column, side: Column, mean: Column) -> Column:
    """The sentence that explains an alert: ``value (106) 4 std devs above mean (100)``."""
    value, sigmas, mean = (
        format_decimal(number, 5) for number in (value, sigmas, mean)
    )
    return F.format_string(
        "value (%s) %s std devs %s mean (%s)", value, sigmas, side, mean
    )
