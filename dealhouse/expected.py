"""Reference SQL used to independently verify the results of the built-in queries.

The statements are written for DuckDB over views named after the archive's tables, and live in the
``sql`` folder next to each ``queries`` module. A statement can select from another by file name and
call the cast macros in ``functions/sql``, such as ``as_money(amount)``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from dealhouse.entities import ACCOUNT_TYPES, ENTITIES, STAGES

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_CAST_MACRO_PATTERN = re.compile(r"\b(as_\w+)\(([^()]+)\)")

_CURATED_FIELD_VALUES = ", ".join(
    str((entity.source_object, name, position))
    for entity in ENTITIES
    for position, name in enumerate(entity.fields, start=1)
)
# The entities' curated fields and picklist values, exposed as lookup tables.
_LOOKUP_QUERIES = {
    "curated_fields": f"SELECT * FROM (VALUES {_CURATED_FIELD_VALUES}) AS t(sf_object, field_name, position)",
    "known_account_types": f"SELECT unnest({list(ACCOUNT_TYPES)})",
    "known_stages": f"SELECT unnest({list(STAGES)})",
}


@cache
def _load_statements(root: Path) -> dict[str, str]:
    return {path.stem: path.read_text().strip() for path in root.glob("*/sql/*.sql")}


def build_expected_sql(name: str, extra_root: Path | None = None) -> str:
    """Build the named query with its dependencies as CTEs and its cast macros expanded.

    ``extra_root`` is an additional package directory to load statements from.
    """
    statements = _LOOKUP_QUERIES | _load_statements(Path(__file__).parent)
    if extra_root:
        statements |= _load_statements(extra_root)
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in _RELATION_PATTERN.findall(statements[relation]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = statements[relation]

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql}\n)" for relation, sql in ctes.items())
    return _CAST_MACRO_PATTERN.sub(
        lambda match: f"({statements[match[1]].replace('$value', f'({match[2]})')})",
        f"WITH {cte_sql}\nSELECT * FROM {name}",
    )
