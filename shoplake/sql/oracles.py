"""Load the SQL files beside this module by query name."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
