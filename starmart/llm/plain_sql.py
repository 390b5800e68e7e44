"""Brute-force DuckDB SQL reference queries that reproduce some corpus jobs from the input tables."""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the named job in :mod:`starmart.llm.queries`."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
