"""Column-level helpers shared by the operators: clocks, parsing and exact arithmetic."""

from orderflow.functions.clock import (
    as_instant,
    instant_minus,
    whole_hours_between,
    whole_minutes_between,
    whole_seconds_between,
)
from orderflow.functions.numeric import (
    exact_mean,
    money_avg,
    money_sum,
    pct_half_up,
    round_money_half_up,
    round_ratio_half_up,
)
from orderflow.functions.parse import parse_event_time

__all__ = [
    "as_instant",
    "instant_minus",
    "whole_hours_between",
    "whole_minutes_between",
    "whole_seconds_between",
    "exact_mean",
    "money_avg",
    "money_sum",
    "pct_half_up",
    "round_money_half_up",
    "round_ratio_half_up",
    "parse_event_time",
]
