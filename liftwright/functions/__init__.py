"""Column expressions shared by every operator: date parsing, day arithmetic,
null-safe arithmetic and rounding."""

from liftwright.functions.dates import (
    DEFAULT_CAMPAIGN_DATE,
    as_column,
    midnight_after,
    ntz_literal,
    parse_iso_timestamp,
    whole_days,
)
from liftwright.functions.numeric import (
    SUM_TYPE,
    as_exact,
    exact_sum,
    finite_or_null,
    round_half_even,
    safe_divide,
    safe_log1p,
)

__all__ = [
    "DEFAULT_CAMPAIGN_DATE",
    "SUM_TYPE",
    "as_column",
    "as_exact",
    "exact_sum",
    "finite_or_null",
    "midnight_after",
    "ntz_literal",
    "parse_iso_timestamp",
    "round_half_even",
    "safe_divide",
    "safe_log1p",
    "whole_days",
]
