"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``plans/sql/<name>.sql`` states what one job returns, in plain SQL over
the input tables (as views named like the tables).  A file may use other jobs'
results by name; :func:`job_sql` inlines those as common table expressions so
every statement stands alone.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")
_USES = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def available() -> list[str]:
    """Jobs with reference SQL (files starting with '_' are shared parts)."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    m = _USES.search(_raw(name))
    if m:
        for dep in (d.strip() for d in m.group(1).split(",")):
            if dep not in seen:
                _dependencies(dep, seen)
                seen.append(dep)
    return seen


def job_sql(name: str) -> str:
    """Self-contained SQL of job ``name``."""
    deps = _dependencies(name, [])
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
