"""Reference SQL, one file per query, stating each result in the DuckDB
dialect over the raw tables registered as views under their own names.
Tests run both engines on the same tables and compare."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
