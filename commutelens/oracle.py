"""DuckDB SQL stating the expected result of each query.

Each query with a statable result has a ``<query>.sql`` file beside the
module that computes it.  The SQL reads views named ``od_main``, ``rac`` and
``landed_lines`` and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("operators", "plans", "sources", "streaming")


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in _PACKAGES:
        folder = resources.files(f"commutelens.{package}")
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
