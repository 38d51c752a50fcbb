"""DuckDB reference SQL for the jobs, used by the tests to check values.

Each file computes one job's result over views named after the input tables. A
file may start with `-- with: a, b` to be preceded by the shared CTE fragments
`_a.sql`, `_b.sql` (each a `name AS (...)` item), in that order.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _read(name: str, folder: str | None = None) -> str:
    for d in ([folder] if folder else []) + [_HERE]:
        path = os.path.join(d, name)
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                return f.read()
    raise FileNotFoundError(name)


def reference_sql(name: str, folder: str | None = None) -> str:
    """The full SQL text of `name`.sql (looked up in `folder` first) with its shared fragments in front."""
    body = _read(f"{name}.sql", folder)
    m = re.match(r"--\s*with:\s*([\w, ]+)\n", body)
    if not m:
        return body
    parts = [_read(f"_{p.strip()}.sql", folder).strip() for p in m.group(1).split(",")]
    rest = body[m.end():].lstrip()
    if rest.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + rest[5:]
    return "WITH " + ",\n".join(parts) + "\n" + rest


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
