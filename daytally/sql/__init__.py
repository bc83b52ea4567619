"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the log tables as views under their own names and
states the query's result by brute force (calendar expansion, self-joins), as an
independent check of the Spark plans.  Open parameters take the same defaults as the
jobs: ``as_of`` is the last date the log holds and open periods cover the whole log.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The reference SQL of one query.  A line ``--@include part`` stands for the shared
    common table expressions kept in ``_part.sql``."""
    lines = []
    for line in _read(name).splitlines():
        if line.startswith("--@include "):
            lines.append(load("_" + line.split()[1]).rstrip())
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
