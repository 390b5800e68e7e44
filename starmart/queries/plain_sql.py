"""Reference implementations of the jobs in DuckDB SQL over the input tables.

The statements in the ``sql`` folder favour clarity over performance, and the tests compare the
Spark jobs' output against them. A statement can select from another by its file name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_plain_sql(name: str) -> str:
    """Load the named statement as a self-contained query."""
    return with_ctes(f"SELECT * FROM {name}")


def with_ctes(query: str) -> str:
    """Prepend the statements that the query depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source not in ctes and has_plain_sql(source):
                statement = (_SQL_DIR / f"{source}.sql").read_text(encoding="utf-8")
                add_dependencies(statement)
                ctes[source] = f"{source} AS (\n{statement})"

    add_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}"
