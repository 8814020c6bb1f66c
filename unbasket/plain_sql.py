"""Reference SQL queries for selected jobs, used to verify their results locally with DuckDB.

Each query is stored next to its job as ``<job>.sql`` and expects the delivery's tables as views of the same names.
"""

from collections.abc import Callable
from importlib.resources import files


def build_job_sql(job: Callable) -> str:
    """Return the job's reference query, prefixed with the shared SQL definitions."""
    package = job.__module__.rpartition(".")[0]
    shared_sql = files("unbasket.jobs").joinpath("staged_definitions.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{files(package).joinpath(f'{job.__name__}.sql').read_text()})"
