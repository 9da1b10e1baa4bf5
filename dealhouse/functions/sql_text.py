"""Quoting and escaping of SQL identifiers and string literals."""

from __future__ import annotations

import re


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote text as a SQL literal, escaping braces so Spark does not substitute ``${name}``."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"
