"""What the queries return, stated a second time in DuckDB SQL so that the tests can compare the two.

A definition lies in the ``sql`` folder beside its query and reads the tables of a dataset as views. ``${name}`` stands
for the shared subquery ``functions/sql/<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "functions" / "sql"


def _expand_sql_includes(path: Path) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda name: f"(\n{_expand_sql_includes(_SHARED_SQL_DIR / f'{name[1]}.sql')})",
        path.read_text("utf-8"),
    )


def load_sql_definitions() -> dict[str, str]:
    """Each definition as one self-contained statement, by the name of its query."""
    return {
        path.stem: _expand_sql_includes(path)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }
