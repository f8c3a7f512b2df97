"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module computes exactly what the query of
the same name returns, over views named after the input tables. A file may
start with the name of a ``.cte.sql`` file in double braces: common table expressions
that several queries share, such as ``{{audit_lines}}``, which ends in the ``audit`` table, and
``{{prepared}}`` with the prepared ``claims`` and the ``clean`` lines among them. Tests compare the
Spark query with the rendered SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    texts = {entry.name: entry.read_text() for entry in resources.files(__name__).iterdir() if entry.name.endswith(".sql")}
    shared = {name.removesuffix(".cte.sql"): text.rstrip() for name, text in texts.items() if name.endswith(".cte.sql")}
    out = {}
    for name, text in texts.items():
        if name.endswith(".cte.sql"):
            continue
        for part, common in shared.items():
            text = text.replace("{{" + part + "}}", common)
        out[name.removesuffix(".sql")] = text
    return dict(sorted(out.items()))
