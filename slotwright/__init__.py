"""Plan, publish and validate ad-inventory allocations on Spark."""

from slotwright.settings import PlanOutput, PlanRun

__all__ = ["PlanOutput", "PlanRun"]
