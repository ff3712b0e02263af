"""DuckDB SQL that states what a query returns, kept beside the jobs as an independent check.

Each ``sql/<query>.sql`` file may start with ``-- with: a b c``; the named
fragments in ``sql/common/`` are then placed, in that order, in a leading
``WITH`` clause, and a body starting with ``,`` adds its own definitions.
The SQL reads views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    parts = [(SQL_DIR / "common" / f"{frag}.sql").read_text().strip() for frag in first.split(":", 1)[1].split()]
    body = rest.strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return "WITH " + ",\n".join(parts) + joiner + body


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
