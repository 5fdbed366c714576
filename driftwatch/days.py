"""UTC date ranges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def ending(cls, last: date, n_days: int) -> DateRange:
        """Return the ``n_days`` days up to and including ``last``."""
        return cls(last - timedelta(n_days - 1), last)

    @classmethod
    def before(cls, day: date, n_days: int) -> DateRange:
        """Return the ``n_days`` days immediately before ``day``."""
        return cls(day - timedelta(n_days), day - timedelta(1))

    def __iter__(self) -> Iterator[date]:
        """Iterate over the dates of a bounded range in ascending order."""
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def history(self, n_days: int) -> DateRange:
        """Return the range covering the ``n_days`` lookback of every day in this bounded range."""
        return DateRange(self.first - timedelta(n_days), self.last - timedelta(1))


ALL_DAYS = DateRange()
