"""Expected-result SQL: DuckDB statements that state what a query returns.

Each ``corpusforge/sql/<name>.sql`` file computes the result of the job of
the same name in :mod:`corpusforge.jobs` directly from the input tables,
registered as views under their table names.  Tests compare the Spark jobs
with them.  Jobs whose work DuckDB cannot express (gzip objects, charsets
other than Latin-1 and UTF-8, file writes, streams) have no statement.
"""

from __future__ import annotations

from importlib import resources

from corpusforge.config import load_permissive_licenses


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in sorted(values))


def oracle_queries() -> dict[str, str]:
    """Name to SQL text of every shipped expected-result statement."""
    folder = resources.files("corpusforge.sql")
    # The permissive keys are shipped once, as data, and filled into the statements.
    keys = _sql_list(load_permissive_licenses())
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text("utf-8").replace("{permissive_keys}", keys)
    return out
