"""Column expressions shared by the operators."""

from cohortwise.functions.columns import (
    as_date,
    calendar_months,
    lifetime_end,
    month_start,
    months_active,
    ratio,
    recorded_churn_date,
    utc_date,
    whole_count,
)

__all__ = [
    "as_date",
    "calendar_months",
    "lifetime_end",
    "month_start",
    "months_active",
    "ratio",
    "recorded_churn_date",
    "utc_date",
    "whole_count",
]
