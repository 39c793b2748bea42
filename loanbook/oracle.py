"""Reference SQL for the jobs, written for DuckDB.

Each ``.sql`` file beside a module states in plain SQL what one job (or one
shared building block) returns, over the book's tables registered as views
under their table names.  A statement may name another file's result as if
it were a table; :func:`oracle_queries` turns those names into common table
expressions, so every composed statement runs on its own.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
FOLDERS = ("operators", "plans", "sources")
# Building blocks that are not jobs of their own.
HELPERS = {"accounts_once", "cohorts_once", "curve_rows"}


def sql_files() -> dict[str, str]:
    out = {}
    for folder in FOLDERS:
        for path in sorted((PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text().strip().rstrip(";")
    return out


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _references(sql: str, names) -> list[str]:
    return [n for n in names if re.search(rf"\b{re.escape(n)}\b", sql)]


def compose(name: str, files: dict[str, str] | None = None) -> str:
    """The statement of ``name`` with every referenced file as a CTE."""
    files = files or sql_files()
    bodies = {n: _strip_comments(s) for n, s in files.items()}
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        for dep in _references(bodies[n], [m for m in bodies if m != n]):
            if dep in stack:
                raise ValueError(f"circular reference {stack + (dep,)}")
            if dep not in order:
                visit(dep, stack + (dep,))
                order.append(dep)

    visit(name, (name,))
    main = bodies[name]
    if not order:
        return main
    ctes = ",\n".join(f"{dep} AS (\n{bodies[dep]}\n)" for dep in order)
    if re.match(r"(?is)^\s*with\s", main):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^\s*with\s", "", main, count=1)
    return "WITH " + ctes + "\n" + main


def oracle_queries() -> dict[str, str]:
    files = sql_files()
    return {n: compose(n, files) for n in files if n not in HELPERS}
