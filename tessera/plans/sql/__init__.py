"""SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of that name over the
raw tables registered as views under their table names.  A file may start with
``-- with: a, b=c`` naming shared common table expressions put in front of it:
``a`` from ``_a.sql`` and ``b`` from ``_c.sql``.  The files are used by tests
that compare the Spark jobs with an independent engine.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def expected_sql(name: str) -> str:
    """The complete SQL of ``name`` with its shared expressions in front."""
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- with:"):
        return body
    parts = [p.strip() for p in first[len("-- with:"):].split(",") if p.strip()]
    pairs = [p.split("=", 1) if "=" in p else (p, p) for p in parts]
    ctes = ",\n".join(f"{n} AS (\n{_text('_' + f).strip()}\n)" for n, f in pairs)
    return f"WITH {ctes}\n{body}"
