"""Business rules for rep qualification and load queueing."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from lanewright.functions.times import as_utc


@dataclass(frozen=True)
class Policy:
    """Configuration for the scoring and dispatch rules.

    Attributes:
        lookback_days: Length of the lookback window; older deliveries are not scored.
        grace_minutes: Maximum delay that still counts as on time.
        min_tracked_pct: Minimum percentage of tracked loads for a rep to qualify.
        min_ontime_pct: Minimum percentage of on-time loads for a rep to qualify.
        max_loads: Maximum number of most recent deliveries scored per rep.
        cutoff_zone: Time zone in which the cutoff's UTC wall-clock time is interpreted. ``UTC``
            gives the exact lookback window; ``America/Chicago`` shortens it by five or six hours.
        delivered_status: Status of a delivered load.
        void_status: Status of a cancelled load.
        queue_user: Placeholder dispatcher ID for unassigned loads.
    """

    lookback_days: int = 14
    grace_minutes: int = 60
    min_tracked_pct: int = 80
    min_ontime_pct: int = 90
    max_loads: int = 300
    cutoff_zone: str = "UTC"
    delivered_status: str = "D"
    void_status: str = "V"
    queue_user: str = "unassigned"

    def __post_init__(self) -> None:
        if self.lookback_days < 1 or self.max_loads < 1:
            raise ValueError("lookback_days and max_loads must be at least 1")
        if self.grace_minutes < 0:
            raise ValueError("grace_minutes must not be negative")
        if not (0 <= self.min_tracked_pct <= 100 and 0 <= self.min_ontime_pct <= 100):
            raise ValueError("thresholds are percentages from 0 to 100")

    @property
    def grace_seconds(self) -> int:
        return self.grace_minutes * 60

    def cutoff(self, run_at: datetime) -> datetime:
        """Return the exclusive lower bound on arrival times for the run at ``run_at``."""
        window_start = as_utc(run_at) - timedelta(days=self.lookback_days)
        return window_start.replace(tzinfo=ZoneInfo(self.cutoff_zone)).astimezone(UTC)


STANDARD = Policy()

# Interval between dispatch cycles.
CYCLE_INTERVAL = timedelta(minutes=5)
