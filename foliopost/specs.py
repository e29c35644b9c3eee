"""Reference SQL queries for validating job results with DuckDB on small datasets.

Each job's query is stored next to its module, in a file named after the job. It can use the tables defined in
``common.sql`` and the input tables, which are registered as views under their own names.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_PATH = Path(__file__).with_name("common.sql")


def spec_file(job: Callable) -> Path:
    """Return the path of a job's reference query. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def with_common_tables(query: str) -> str:
    """Combine a query with ``common.sql`` into one self-contained statement."""
    return (
        f"{_COMMON_SQL_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
    )


def spec_sql(job: Callable) -> str:
    """Return the SQL that computes the job's expected output with default settings."""
    return with_common_tables(spec_file(job).read_text(encoding="utf-8"))
