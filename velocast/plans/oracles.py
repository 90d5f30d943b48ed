"""Reference SQL for the jobs, written for DuckDB over the landed tables.

Each ``sql/<name>.sql`` file states in plain SQL what the job ``name``
returns, over views named after the landed tables. The tests run it next to
the Spark job and compare the rows. A line ``@include part`` inlines the
common table expressions of ``sql/part.sql``; such shared parts have names
starting with an underscore.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its includes expanded."""
    out = []
    for line in _body(name).splitlines():
        if line.startswith("@include "):
            out.append(_body(line.split(maxsplit=1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the jobs that have reference SQL (include parts excluded)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
