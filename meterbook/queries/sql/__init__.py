"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour readability over performance and share no code with the Spark jobs. The tests compare
the results of the two. ``definitions.sql`` contains the definitions shared by the statements.
"""

from importlib.resources import files


def with_definitions(statement: str) -> str:
    """Wrap the statement in a complete query that includes the shared definitions."""
    return f"{_read_sql_file('definitions')}\nSELECT * FROM (\n{statement})"


def get_query_sql(query_name: str) -> str:
    """Return the complete SQL for the named query."""
    return with_definitions(_read_sql_file(query_name))


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }
    return sorted(names - {"definitions"})


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
