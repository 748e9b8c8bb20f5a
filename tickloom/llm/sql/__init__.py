"""Reference DuckDB queries for the corpus jobs expressible in plain SQL. Not designed to scale."""

from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return the SQL for the named job. The query reads the corpus tables as views."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
