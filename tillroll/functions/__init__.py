"""Reusable column expressions."""

from tillroll.functions.columns import (
    COMPLETED,
    day_of,
    hashed_uniform,
    is_completed,
    month_of,
    sum_or_zero,
)

__all__ = ["COMPLETED", "day_of", "hashed_uniform", "is_completed", "month_of", "sum_or_zero"]
