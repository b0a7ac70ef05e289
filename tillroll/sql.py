"""Reference SQL for queries whose answer SQL can state exactly.

Each ``.sql`` file sits beside the code it describes (``operators/sql``,
``plans/sql``, ``sources/sql``), is named for what it computes, and runs on DuckDB over views
named after the lake tables. Tests compare every such query with its job.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["tillroll.operators", "tillroll.plans", "tillroll.sources"]


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        if not folder.is_dir():
            continue
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
