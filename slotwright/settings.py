"""Configuration for a planner run and its outputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

HOUR_SECONDS = 3600
DAY_HOURS = 24
DAY_SECONDS = DAY_HOURS * HOUR_SECONDS
OUTPUT_FORMATS = ("json", "tsv")


@dataclass(frozen=True)
class PlanRun:
    """The timestamp and business settings of a planner run.

    Attributes:
        run_time: Epoch seconds. Determines the plan day and is included in every slice id.
        current_hour: First hour of the plan day that can still be bought.
        default_share: Share of a campaign's remaining impressions reserved for its default slices.
        strategy_id: Buying strategy id written to every bundle.
        min_share: Planning stops once the plan provably reaches this fraction of the optimum.
        strict_goals: Exclude campaigns whose goal is set in units instead of a daily quota.
        soft_targets: Trade off volume against fill, pacing and KPI targets instead of only reporting them.
    """

    run_time: int
    current_hour: int
    default_share: float = 0.2
    strategy_id: int = -1
    min_share: float = 0.95
    strict_goals: bool = False
    soft_targets: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.current_hour < DAY_HOURS:
            raise ValueError(
                f"the current hour must lie between 0 and 23, not {self.current_hour}"
            )
        if not 0 <= self.default_share <= 1:
            raise ValueError(
                f"the default share must lie between 0 and 1, not {self.default_share}"
            )
        if not 0 < self.min_share <= 1:
            raise ValueError(
                f"the minimum share must be above 0 and at most 1, not {self.min_share}"
            )

    @classmethod
    def at(cls, run_time: int, **settings) -> PlanRun:
        """Create a run whose current hour is the UTC hour of ``run_time``."""
        return cls(run_time, run_time % DAY_SECONDS // HOUR_SECONDS, **settings)

    @property
    def day_start(self) -> int:
        """Midnight (UTC) of the plan day, in epoch seconds."""
        return self.run_time - self.run_time % DAY_SECONDS

    @property
    def plan_date(self) -> date:
        return utc_time(self.run_time).date()

    @property
    def archive_name(self) -> str:
        """The folder in which the run's outputs are kept, such as ``2025_03_12_09``."""
        return f"{self.plan_date:%Y_%m_%d}_{self.current_hour:02d}"


@dataclass(frozen=True)
class PlanOutput:
    """A plan's output settings. JSON bundles are always written; format ``tsv`` adds a tab-separated copy."""

    folder: str
    name: str = "plan"
    format: str = "json"

    def __post_init__(self) -> None:
        if not self.name or "." in self.name or "/" in self.name:
            raise ValueError(
                f"a plan name must be non-empty and hold no dot or slash: {self.name!r}"
            )
        if self.format not in OUTPUT_FORMATS:
            raise ValueError(
                f"the format must be one of {', '.join(OUTPUT_FORMATS)}, not {self.format!r}"
            )


def utc_time(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)
