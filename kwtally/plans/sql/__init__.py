"""Reference SQL, one file per result, stating in plain SQL what a query returns.

The files run on DuckDB over the stored tables registered as views under
their table names; tests compare each query with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
