"""Reference definitions of job outputs in plain DuckDB SQL.

The queries live in the `sql` directories next to the job modules. They favour clarity and correctness
over performance, and can reference input tables and each other by name. Tests validate job outputs against them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

_SQL_PACKAGES = ("verigrid.plans", "verigrid.streaming")


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, covering job outputs and shared intermediate steps."""
    return sorted(_load_sql_files())


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies included as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[current])
        dependencies[current] = sorted(set(sources) & set(_load_sql_files()))
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
