"""Quoting for expressions written as SQL text.

Builders of wide selections write SQL text: Spark parses one string per column,
where a tree of column objects costs a call to the JVM for every node. A daily
run builds such selections for dozens of columns, several times a day.
"""

from __future__ import annotations


def quoted(column: str) -> str:
    """A column name as an identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: object) -> str:
    """A number or text as a literal."""
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
