"""Date settings for a build, pinned so that reruns are reproducible."""

from dataclasses import dataclass
from datetime import date, timedelta

DEFAULT_START_DATE = date(2020, 1, 1)


@dataclass(frozen=True)
class Settings:
    """Build settings. The reporting calendar runs from ``start_date`` through ``today``.

    Set ``lookback_days`` for a development build: staging keeps only that many recent days, while
    the calendar still covers the full range.
    """

    today: date
    start_date: date = DEFAULT_START_DATE
    lookback_days: int | None = None
    scorecard_days: int = 365

    def __post_init__(self) -> None:
        if self.start_date > self.today:
            raise ValueError(
                f"start date {self.start_date} is after today, {self.today}"
            )
        if self.lookback_days is not None and self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")

    def days_ago(self, days: int) -> date:
        """Return the start date of a trailing window of ``days`` days."""
        return self.today - timedelta(days=days)

    @property
    def staging_start(self) -> date:
        """The earliest received date included in staging."""
        if self.lookback_days is None:
            return self.start_date
        return max(self.start_date, self.days_ago(self.lookback_days))

    @property
    def scorecard_start(self) -> date:
        """The earliest received date included in the company scorecard."""
        return self.days_ago(self.scorecard_days)

    def to_record(self) -> dict:
        """Return the settings as a JSON-serializable dict for the build's commit log."""
        return {
            **vars(self),
            "today": str(self.today),
            "start_date": str(self.start_date),
        }

    @classmethod
    def from_record(cls, record: dict) -> "Settings":
        """Create settings from a dict produced by :meth:`to_record`."""
        dates = {
            name: date.fromisoformat(record[name]) for name in ("today", "start_date")
        }
        return cls(**{**record, **dates})
