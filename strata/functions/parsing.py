"""Expressions that turn extract text into typed values.

They are SQL text over a column name, made of regular expressions and
``try_cast``, so they stay inside whole-stage code generation and never leave
the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import quoted

# An optional sign and ASCII decimal digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent, or NaN.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^NaN\z"
# Month/day/year with one or two digit month and day and a four digit year.
_MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# White space around a decimal number, which the decimal rule ignores.
_WHITE_SPACE = r"' \t\n\r\f\u000b'"


def strict_int(column: str) -> str:
    """Text to int when it is a sign and digits within 32-bit range, else null.

    ``015`` is 15; ``16.5``, `` 16`` and ``sixteen`` are null.
    """
    c = quoted(column)
    return f"CASE WHEN {c} RLIKE r'{_INTEGER_TEXT}' THEN try_cast({c} AS INT) END"


def strict_double(column: str) -> str:
    """Text to double when, ignoring surrounding white space, it is a decimal
    number (exponent allowed) or NaN; anything else (``1,5``, ``-``) is null."""
    trimmed = f"btrim({quoted(column)}, {_WHITE_SPACE})"
    return f"CASE WHEN {trimmed} RLIKE r'{_DECIMAL_TEXT}' THEN try_cast({trimmed} AS DOUBLE) END"


def strict_mdy_date(column: str) -> str:
    """Text written as month/day/year to a date; anything else, including
    impossible dates such as 2/30/2026, becomes null."""
    c = quoted(column)
    return f"CASE WHEN {c} RLIKE r'{_MDY_TEXT}' THEN try_to_date({c}, 'M/d/yyyy') END"


def normalised_header(header: Column) -> Column:
    """The header's names split at commas, trimmed of spaces and lower-cased."""
    return F.transform(F.split(header, ",", -1), lambda name: F.lower(F.trim(name)))


def header_matches(header: Column, names: Sequence[str]) -> Column:
    """True when the header lists exactly ``names`` in order, ignoring case and
    spaces around each name; false for a null header."""
    expected = F.split(F.lit(",".join(names).lower()), ",", -1)
    return F.coalesce(normalised_header(header) == expected, F.lit(False))
