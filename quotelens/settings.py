"""Run configuration: call selection filters and market settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

# Default lookback window for a run, in days.
LOOKBACK_DAYS = 7


@dataclass(frozen=True)
class CallSelection:
    """Filter on call segment and start time in ``[start, end)``; ``None`` disables a condition."""

    segment: str | None = None
    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def calendar_lookback(
        cls, segment: str | None, run_time: datetime, days: int = LOOKBACK_DAYS
    ) -> CallSelection:
        """Select calls since midnight ``days`` days before the run, with no upper bound."""
        return cls(
            segment, datetime.combine(run_time.date() - timedelta(days), time.min)
        )

    @classmethod
    def rolling_lookback(
        cls, segment: str | None, run_time: datetime, days: int = LOOKBACK_DAYS
    ) -> CallSelection:
        """Select calls since exactly ``days`` days before ``run_time``, with no upper bound."""
        return cls(segment, run_time - timedelta(days))


@dataclass(frozen=True)
class Market:
    """Canonical names of the bank whose calls are analyzed and the country it sends money from."""

    own_bank: str
    home_country: str
