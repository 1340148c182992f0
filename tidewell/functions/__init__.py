"""Column expressions used across the operators and workloads."""

from tidewell.functions.parse import (
    CATALOGUE_DATE_FORMATS,
    LAYOFF_DATE_FORMATS,
    parse_date,
)
from tidewell.functions.text import (
    fold,
    folded_equals,
    folded_isin,
    is_blank,
    replace_text,
    starts_with_folded,
    trim_spaces,
    trim_trailing,
)

__all__ = [
    "CATALOGUE_DATE_FORMATS",
    "LAYOFF_DATE_FORMATS",
    "fold",
    "folded_equals",
    "folded_isin",
    "is_blank",
    "parse_date",
    "replace_text",
    "starts_with_folded",
    "trim_spaces",
    "trim_trailing",
]
