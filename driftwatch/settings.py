"""Run settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime, timedelta

from driftwatch.days import DateRange


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    Attributes:
        run_day: Logical date of the run; defaults to today in UTC. Nothing else depends on the
            clock, so every run is reproducible.
        enabled: Whether alert runs are enabled.
        triggers: Number of times the scheduled run is triggered per call. A second trigger picks
            up samples that were loaded during the first.
        latency_sigmas, throughput_sigmas: Width of the control band, in standard deviations.
        latency_margin, throughput_margin: Width of the percentage band, as a fraction of the mean.
        history_days: Days of history in a baseline.
        window_days: Days of samples that an alert run evaluates, including the run day.
        baseline_max_age_days: Maximum age of a usable stored baseline.
        bootstrap: Evaluate the whole window where no alert is stored yet. The watermark is read
            from the alert table, so without this an empty table stays empty.
        generic_table: The wide sample table that the generic check reads: an input table, a table
            built by a job, or a catalog table or view given as ``database.name``. Streaming
            supports only input tables.
        generic_test, generic_machine_type: Select the stored alerts that set the generic check's
            watermark.
        generic_sigmas, generic_margin: Control and percentage band widths for the generic check.
        state_dir: Shared directory for all job output. Jobs with the same directory see each
            other's results. If unset, the job is a dry run in a new scratch directory.
        catalog_database: Database that `catalog_migration` publishes tables to. A dry run adds a
            random suffix so that it cannot modify real tables.
        state_buckets: Number of buckets for a new streaming table that is not partitioned by day.
            Each micro-batch rewrites the buckets it affects.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        poll_seconds: If set, streams poll for files at this interval until the run day ends.
            Otherwise they process the available files and stop.
    """

    run_day: date = field(default_factory=lambda: datetime.now(UTC).date())
    enabled: bool = True
    triggers: int = 1
    latency_sigmas: float = 4.0
    throughput_sigmas: float = 5.0
    latency_margin: float = 0.05
    throughput_margin: float = 0.05
    history_days: int = 10
    window_days: int = 3
    baseline_max_age_days: int = 30
    bootstrap: bool = False
    generic_table: str = "wide_samples"
    generic_test: str = "iperf"
    generic_machine_type: str = "q2-general-80"
    generic_sigmas: float = 1.0
    generic_margin: float = 0.05
    state_dir: str | None = None
    catalog_database: str = "driftwatch"
    state_buckets: int = 16
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def __post_init__(self) -> None:
        positive_fields = (
            "history_days",
            "window_days",
            "state_buckets",
            "files_per_batch",
            "poll_seconds",
        )
        for name in positive_fields:
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1")
        for setting in fields(self):
            if (
                setting.type in ("int", "float")
                and not getattr(self, setting.name) >= 0
            ):
                raise ValueError(f"{setting.name} must not be negative")

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> Settings:
        """Parse config file or command-line values, using defaults for omitted settings.

        Unknown names raise ``ValueError`` so that a misspelt threshold is not silently ignored.
        """
        field_types = {
            setting.name: setting.type.removesuffix(" | None")
            for setting in fields(cls)
        }
        parsed = {}
        for name, value in values.items():
            if name not in field_types:
                raise ValueError(f"unknown setting {name!r}")
            try:
                parsed[name] = _PARSERS[field_types[name]](str(value))
            except (KeyError, ValueError):
                raise ValueError(
                    f"{name} must be of type {field_types[name]}, not {value!r}"
                ) from None
        return cls(**parsed)

    @property
    def alert_window(self) -> DateRange:
        """The date range that an alert run evaluates."""
        return DateRange.ending(self.run_day, self.window_days)

    @property
    def generic_window(self) -> DateRange:
        """The generic check's date range: the history, then the previous day and the run day."""
        return DateRange.ending(self.run_day, self.history_days + 2)

    @property
    def up_to_run_day(self) -> DateRange:
        """All dates up to and including the run day."""
        return DateRange(last=self.run_day)

    @property
    def oldest_baseline_day(self) -> date:
        """The earliest baseline entry date that is still valid on the run day."""
        return self.run_day - timedelta(self.baseline_max_age_days)


_PARSERS = {
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "date": date.fromisoformat,
    "float": float,
    "int": int,
    "str": str,
}

# A job called without settings performs a dry run for the last day of the example tables.
DEFAULTS = Settings(run_day=date(2024, 1, 30), triggers=2)
