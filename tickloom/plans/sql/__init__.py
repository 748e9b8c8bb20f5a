"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

Each file is named after its job and reads the input tables as views. The tests compare each job's
output with the result of its reference query.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the common table expressions in ``shared_tables.sql`` to a query."""
    return f"{_read_sql_file('shared_tables')}SELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load the named job's reference query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(name))


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
