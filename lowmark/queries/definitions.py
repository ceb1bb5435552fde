"""Reference SQL implementations of the queries.

``sql/<query>.sql`` targets DuckDB, with each exported table available as a view of the same name.
The SQL favors clarity over performance, and the tests compare the Spark results against it.
``sql/shared`` contains CTEs used by multiple definitions, which reference them like tables.
"""

import re
from functools import cache
from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained statement for each query expressible in SQL, keyed by query name."""
    return {
        name: prepend_shared_ctes(statement)
        for name, statement in _read_sql_files("sql").items()
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared SQL and query definitions that a statement depends on as CTEs."""
    sql_by_name = {**_read_sql_files("sql"), **_read_sql_files("sql/shared")}
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency, sql_by_name[dependency])
        ctes[name] = f"{name} AS (\n{sql}\n)"

    add_cte("answer", statement)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM answer"


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    entries = sorted(
        (files("lowmark.queries") / folder).iterdir(), key=lambda entry: entry.name
    )
    sql_files = (entry for entry in entries if entry.name.endswith(".sql"))
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text("utf-8")
        for sql_file in sql_files
    }
