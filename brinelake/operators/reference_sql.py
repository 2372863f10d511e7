"""Reference SQL (DuckDB dialect) stating what several queries return.

`sql/sales_layers.sql` builds the bronze, silver and unified layers from the
raw tables as a WITH list; each `sql/<query>.sql` adds the final SELECT. The
tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")
_BASE = "sales_layers"


def names() -> list[str]:
    """The queries that have reference SQL."""
    return sorted(p.stem for p in _FOLDER.glob("*.sql") if p.stem != _BASE)


def reference_sql(name: str) -> str:
    """The complete statement for one query."""
    base = (_FOLDER / f"{_BASE}.sql").read_text()
    return base + "\n" + (_FOLDER / f"{name}.sql").read_text()
