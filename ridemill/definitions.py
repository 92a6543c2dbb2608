"""Reference SQL for job results, used as documentation and in tests.

A job whose result can be expressed exactly in SQL has a ``<job>.sql`` file next to its module. The
queries target DuckDB, read the tables of a data directory, and favour clear correctness over
performance. They may use the shared CTEs in ``trips.sql``. The jobs themselves never run them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("trips.sql")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{_SHARED_CTES_PATH.read_text()}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's full reference query, or None if its result cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(sql_path.read_text()) if sql_path.exists() else None
