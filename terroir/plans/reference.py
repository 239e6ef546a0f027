"""Reference SQL (DuckDB dialect) stating what the main queries return, for tests.

Each ``sql/<name>.sql`` file is one relation over the source tables (which
must be registered as views under their table names) or over other
relations it lists on its ``-- needs:`` line.  ``reference_sql(name)``
assembles a single self-contained statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> tuple[str, list[str]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return "\n".join(body).strip().rstrip(";"), needs


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _read(n)[1]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[0]}\n)" for n in order[:-1]]
    body = _read(name)[0]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
