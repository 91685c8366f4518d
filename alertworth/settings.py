"""Run configuration: as-of time, windows and thresholds. No job reads the wall clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

FIXED_DATE_POLICIES = ("flag", "skip", "convert")


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


@dataclass(frozen=True)
class TrailingWindow:
    """A lookback window from the run's as-of time, used to measure precision."""

    name: str
    days: int


@dataclass(frozen=True)
class Timeframe:
    """A time range over which alerts are replayed, in days before the start of the run day.

    Both bounds are inclusive. Without `to_days` it has no upper bound.
    """

    name: str
    label: str
    from_days: int
    to_days: int | None = None

    @property
    def days(self) -> int:
        return self.from_days - (self.to_days or 0)

    def start(self, today: datetime) -> datetime:
        return today - timedelta(days=self.from_days)

    def end(self, today: datetime) -> datetime | None:
        return None if self.to_days is None else today - timedelta(days=self.to_days)


@dataclass(frozen=True)
class Gate:
    """Thresholds an alert must meet to be escalated.

    Its monthly review load must stay below `max_load`. Its bad rate must reach `min_rate` percent,
    or `reduced_rate` percent if it also catches `min_tpv` dollars of fraud a month.
    """

    min_rate: float = 8
    reduced_rate: float = 6
    min_tpv: float = 14_000
    max_load: int = 600


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    Attributes:
        as_of: The run's reference timestamp. Scheduled runs always set it.
        scope_days: The lookback, in days, for including sheet rows in the review queue.
        windows: The precision windows, sorted shortest first on initialization.
        recent, mature: The replay timeframes. The mature one allows for late-arriving fraud labels.
        min_precision_pct: The precision an alert must reach in at least one window to be replayed.
        gate: The escalation thresholds.
        fixed_dates: How rule conversion handles a condition on a fixed date: `flag` it for an
            analyst, `skip` it, or `convert` a lower bound into an offset from the run day.
    """

    as_of: datetime = datetime(2024, 1, 31, 2, tzinfo=timezone.utc)
    scope_days: int = 30
    windows: tuple[TrailingWindow, ...] = (
        TrailingWindow("1d", 1),
        TrailingWindow("3d", 3),
        TrailingWindow("1w", 7),
        TrailingWindow("2w", 14),
        TrailingWindow("1m", 30),
    )
    recent: Timeframe = Timeframe("last_2w", "Last 2 weeks", 14)
    mature: Timeframe = Timeframe("mature_90_30", "Mature (90→30 days)", 90, 30)
    min_precision_pct: float = 10
    gate: Gate = Gate()
    fixed_dates: str = "flag"

    def __post_init__(self) -> None:
        if self.fixed_dates not in FIXED_DATE_POLICIES:
            raise ValueError(
                f"fixed_dates must be one of {FIXED_DATE_POLICIES}, not {self.fixed_dates!r}"
            )
        if not self.windows:
            raise ValueError("at least one precision window is needed")
        object.__setattr__(self, "as_of", as_utc(self.as_of))
        object.__setattr__(
            self, "windows", tuple(sorted(self.windows, key=lambda window: window.days))
        )

    @property
    def today(self) -> datetime:
        """UTC midnight at the start of the run day."""
        return self.as_of.replace(hour=0, minute=0, second=0, microsecond=0)

    @property
    def run_date(self) -> str:
        return self.as_of.strftime("%Y%m%d")

    @property
    def timeframes(self) -> tuple[Timeframe, Timeframe]:
        return self.recent, self.mature

    @property
    def mature_before(self) -> datetime:
        """Label maturity cutoff: payments created before it have had time to receive fraud labels."""
        return self.mature.end(self.today) or self.today

    def cutoff(self, days: int) -> datetime:
        return self.as_of - timedelta(days=days)


DEFAULTS = Settings()
