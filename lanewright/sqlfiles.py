"""Load the reference SQL that defines a query's expected result.

Most built-in queries have a matching ``sql/NAME.sql``, a straightforward DuckDB implementation
over views of the input tables. The tests compare the two results. A header line such as
``-- uses: deliveries`` lists the CTEs in ``sources/sql/terms`` that the file depends on.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Estimates and fitted models have none."""
    return "." in query.__module__ and _get_sql_file(query).is_file()


def load_sql(query: Callable) -> str:
    """Return the query's reference SQL as a standalone statement that yields naive UTC times."""
    return prepend_ctes(_get_sql_file(query).read_text(encoding="utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prepend the CTEs that a statement depends on, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        header = re.match(r"-- uses: (.+)", sql)
        for name in header.group(1).split(", ") if header else ():
            cte_file = files("lanewright.sources") / "sql" / "terms" / f"{name}.sql"
            definition = cte_file.read_text(encoding="utf-8")
            collect_ctes(definition)
            ctes.setdefault(name, definition)

    collect_ctes(statement)
    if not ctes:
        return statement
    cte_list = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_list}\nSELECT * FROM (\n{statement}\n)"
