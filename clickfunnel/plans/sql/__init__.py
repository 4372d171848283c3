"""DuckDB SQL stating what some queries return, over the same tables as views.

Each ``<query>.sql`` file computes that query's rows from the tables alone;
the tests run it and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Query name to its SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
