"""Table-level jobs: each reads the stored tables under a root folder and
returns one result DataFrame.  Function names are the job names.

Reference SQL for a job, where one states its result exactly, lives in
``barwise/jobs/sql/<job>.sql`` and runs on DuckDB over the same Parquet files
(views named after the tables); the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Text of the reference SQL for job ``name``, or None when it has none."""
    path = resources.files("barwise.jobs").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("barwise.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


JOB_MODULES = (
    "barwise.jobs.bars",
    "barwise.jobs.indicators",
    "barwise.jobs.signals",
    "barwise.jobs.orders",
    "barwise.jobs.runs",
    "barwise.jobs.reports",
)


def find(name: str):
    """The job function called ``name``."""
    from importlib import import_module

    for mod_name in JOB_MODULES:
        try:
            mod = import_module(mod_name)
        except ModuleNotFoundError as err:
            if err.name == mod_name:
                continue
            raise
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod_name:
            return fn
    raise KeyError(name)
