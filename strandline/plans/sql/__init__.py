"""Reference DuckDB SQL for the queries, written against views named after the dataset's tables."""

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the available SQL statements, keyed by query name."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }
