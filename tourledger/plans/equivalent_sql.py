"""Equivalent DuckDB SQL: an independent reference implementation of each query, which the tests compare against.

`sql/NAME.sql` implements the query NAME over views named after the tables. In it, `{{OTHER}}` expands to
the contents of `sql/OTHER.sql` or `sql/shared/OTHER.sql`, and `{{OTHER: x}}` also substitutes `x` for
every `$it` in the included file.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: (.*?))?\}\}")


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (include_path,) = _SQL_DIR.rglob(f"{match[1]}.sql")
        return f"({_expand_includes(include_path)}\n)".replace("$it", match[2] or "")

    return _INCLUDE_PATTERN.sub(
        resolve_include, path.read_text(encoding="utf-8").strip()
    )


def load_equivalent_sql() -> dict[str, str]:
    """Return a self-contained statement for each query that has a SQL equivalent, keyed by query name."""
    return {
        path.stem: _expand_includes(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
