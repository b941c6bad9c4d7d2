"""Reference SQL implementations of the queries, run in DuckDB against the feed tables.

A ``.sql`` file next to each query's code defines its expected result and is not tuned for scale.
The tests compare the two. Views shared by multiple statements are in ``shared_views.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEW_PATTERN = re.compile(r"^CREATE VIEW (\w+) AS\n(.*?);$", re.MULTILINE | re.DOTALL)


def load_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL statements of the packages in ``root`` by name, with shared views inlined."""
    views = _VIEW_PATTERN.findall(
        (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    )
    return {
        path.stem: _inline_views_as_ctes(path.read_text(encoding="utf-8"), views)
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def _inline_views_as_ctes(statement: str, views: list[tuple[str, str]]) -> str:
    ctes: list[str] = []
    for name, body in reversed(views):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{body}\n)")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
