"""Column expressions used across the operators."""

from saffron.functions.columns import (
    DAY_NAMES,
    DAY_SHORT_NAMES,
    MONTH_SHORT_NAMES,
    calendar_parts,
    clip_at_zero,
    day_name,
    elapsed_days,
    flag,
    format_count,
    format_money,
    format_percent,
    margin_pct,
    month_name,
    month_period,
    normalize_order_id,
    round_half_even,
    safe_ratio,
    sale_timestamp,
    truncate_text,
    zero_money,
)

__all__ = [
    "DAY_NAMES",
    "DAY_SHORT_NAMES",
    "MONTH_SHORT_NAMES",
    "calendar_parts",
    "clip_at_zero",
    "day_name",
    "elapsed_days",
    "flag",
    "format_count",
    "format_money",
    "format_percent",
    "margin_pct",
    "month_name",
    "month_period",
    "normalize_order_id",
    "round_half_even",
    "safe_ratio",
    "sale_timestamp",
    "truncate_text",
    "zero_money",
]
