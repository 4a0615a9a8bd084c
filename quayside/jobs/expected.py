"""DuckDB reference queries for validating job results on small datasets.

Each query is stored in ``sql/`` under its job's name and expects the input tables as views. Jobs
whose result is approximate, model-based or inherently sequential have no reference query.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_expected_sql(job_name: str) -> bool:
    """Return whether the job has a reference query."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def expected_sql(job_name: str) -> str:
    """Return the job's reference query with the shared CTEs prepended."""
    return f"WITH\n{job_sql('shared_steps')}SELECT * FROM (\n{job_sql(job_name)})"


def job_sql(job_name: str) -> str:
    """Return only the job's query, for a database that has the :func:`shared_ctes` as tables."""
    return (_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8")


def shared_ctes() -> dict[str, str]:
    """Return a mapping of shared CTE names to their queries, in dependency order."""
    cte_pattern = r"^(\w+) AS (?:MATERIALIZED )?\((.*?)\)(?:,\n\n|\n\Z)"
    return dict(
        re.findall(cte_pattern, job_sql("shared_steps"), re.DOTALL | re.MULTILINE)
    )
