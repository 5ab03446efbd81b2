"""Expressions for derived business values, as SQL text: day differences,
weighted sums and threshold labels."""

from __future__ import annotations

from collections.abc import Sequence

from strata.functions.text import literal, quoted


def day_difference(start: str, end: str) -> str:
    """Whole days from ``start`` to ``end``; null when either is null."""
    return f"datediff({quoted(end)}, {quoted(start)})"


def weighted_sum(terms: Sequence[tuple[str, float]]) -> str:
    """Sum of column × weight in double arithmetic, added left to right."""
    return " + ".join(f"CAST({quoted(column)} AS DOUBLE) * {literal(float(weight))}" for column, weight in terms)


def threshold_label(value: str, limit: int, missing: str, within: str, beyond: str) -> str:
    """``missing`` for a null value of the expression ``value``, ``within`` up to
    and including ``limit``, ``beyond`` above it."""
    return (
        f"CASE WHEN {value} IS NULL THEN {literal(missing)} WHEN {value} <= {literal(limit)} THEN {literal(within)} "
        f"ELSE {literal(beyond)} END"
    )
