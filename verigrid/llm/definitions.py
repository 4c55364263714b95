"""Reference implementations of some queries in plain DuckDB SQL, which the tests use to validate results."""

from importlib import resources


def load_sql_statement(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
