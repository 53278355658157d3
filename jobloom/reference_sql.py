"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file sits beside the module that computes the job.  It reads
the input tables as views of the same names and computes the job's expected
rows with the same default parameters.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def _sql_files():
    root = resources.files(__package__)
    for folder in [root, *[e for e in root.iterdir() if e.is_dir()]]:
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                yield entry


def load(name: str) -> str:
    for entry in _sql_files():
        if entry.name == f"{name}.sql":
            return entry.read_text()
    raise KeyError(name)


def load_all() -> dict:
    return dict(sorted((e.name[:-4], e.read_text()) for e in _sql_files()))
