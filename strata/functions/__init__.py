"""Expressions over columns: typing of extract text and derived business values."""

from strata.functions.metrics import day_difference, threshold_label, weighted_sum
from strata.functions.parsing import (
    header_matches,
    normalised_header,
    strict_double,
    strict_int,
    strict_mdy_date,
)

__all__ = [
    "day_difference",
    "header_matches",
    "normalised_header",
    "strict_double",
    "strict_int",
    "strict_mdy_date",
    "threshold_label",
    "weighted_sum",
]
