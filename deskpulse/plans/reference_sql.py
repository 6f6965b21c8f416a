"""Reference SQL for the published queries, runnable on DuckDB over the raw tables.

Each ``sql/<query>.sql`` file is the final SELECT of one query; it reads the
views ``clean``, ``members``, ``fact`` and ``named`` that ``sql/ticket_warehouse.sql``
derives from the raw tables. These queries are independent restatements used
to test the Spark jobs, not a second implementation the library runs.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_query_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and f != "ticket_warehouse.sql")


def reference_sql(name: str) -> str | None:
    """The complete reference statement for ``name``, or None when it has none."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as fh:
        return with_warehouse_views("\n".join(line for line in fh.read().splitlines() if not line.startswith("--")))


def with_warehouse_views(body: str) -> str:
    """A statement that may select from the views of ``ticket_warehouse.sql``."""
    with open(os.path.join(_SQL_DIR, "ticket_warehouse.sql")) as fh:
        prefix = fh.read()
    if body.lstrip().upper().startswith("WITH "):
        # The query's own views extend the shared WITH list.
        body = "," + body.lstrip()[4:]
    return prefix.rstrip() + "\n" + body
