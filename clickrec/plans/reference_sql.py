"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each file in ``sql/`` is named after the job it checks and reads the raw tables as views
(``train_log``, ``test_log``, ``city_alias``, ``city_tiers``, ``title_rules``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
