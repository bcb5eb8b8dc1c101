"""Reference SQL that states what each exactly-specified job returns.

The ``sql`` folder holds one DuckDB query per result, written independently of
the Spark code so the two can be compared row for row over the same tables. A
file may build on others: its first comment line ``-- needs: a, b`` names them,
and :func:`standalone` inlines them as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def needs(name: str) -> list[str]:
    for line in text(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in needs(name):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def standalone(name: str) -> str:
    """The query ``name`` with everything it builds on inlined; reads only raw tables."""
    deps = _ordered(name, [])
    if not deps:
        return text(name)
    ctes = ",\n".join(f"{d} AS (\n{text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text(name)}\n)"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
