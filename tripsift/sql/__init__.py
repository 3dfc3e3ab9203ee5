"""Specification SQL (DuckDB dialect) stating what the queries return.

``_prelude.sql`` defines the shared steps as common table expressions: the
parsed forget list (``fl``), normalized zones (``z``, ``zk``), valid, in-window
and selected trips (``valid``, ``win``, ``sel``), the labelled stages (``pl``,
``dl``, ``bl``, ``loc``) and three intermediate reports.  Each ``NAME.sql`` holds
the rest of one query - optional further expressions starting with a comma,
then the final SELECT - over views named ``trips``, ``zones`` and
``forget_list``.  A first line ``-- recursive`` marks a body that defines a
recursive expression (the iterative distance-cap search).  Tests compare each Spark query with the SQL of the same name.
"""

from __future__ import annotations

from importlib import resources

# Queries whose result is, by definition, that of another query.
SAME_RESULT = {
    "sink_report_csv": "fare_by_distance",
    "stage_filtered_trips": "select_trips",
    "erase_forgotten_taxis": "exclude_forgotten",
    "report_run_restart": "report_run",
}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def compose(body: str) -> str:
    """Complete SQL from the shared steps and the rest of one query."""
    # A body whose first line is "-- recursive" defines a recursive expression.
    keyword = "WITH RECURSIVE " if body.lstrip().startswith("-- recursive") else "WITH "
    return keyword + _read("_prelude.sql").strip() + "\n" + body.strip() + "\n"


def oracle_queries() -> dict[str, str]:
    """Map of query name to its complete specification SQL text."""
    folder = resources.files(__name__)
    bodies = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    }
    out = {name: compose(body) for name, body in bodies.items()}
    for alias, target in SAME_RESULT.items():
        out[alias] = out[target]
    return out
