"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file computes the job's result over views named after the landed tables.
A file may include another one's query as a CTE body with ``{{name}}``; files whose names begin with
``part_`` serve only that.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def reference_sql(name: str) -> str:
    """The expanded reference SQL of one job."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("part_"))
