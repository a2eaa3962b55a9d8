"""Domain-free DataFrame operators: calendars, grids, look-backs and graph components."""

from stockledger.operators.graph import connected_components
from stockledger.operators.temporal import (
    asof_join,
    calendar,
    day_grid,
    latest_dates_before,
    latest_per_key,
    next_values,
)

__all__ = ["asof_join", "calendar", "connected_components", "day_grid", "latest_dates_before",
           "latest_per_key", "next_values"]
