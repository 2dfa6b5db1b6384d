"""Reference implementations in plain DuckDB SQL, which the tests use to verify job results.

Each `<name>.sql` file is stored next to its job. A `-- uses: a, b` directive declares other files that it
queries as tables, and a `-- reads a as b` directive substitutes `a` for `b` in the query and its dependencies.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_definitions()


def get_sql_definition(name: str) -> str:
    """Build a self-contained query over the warehouse tables, with dependencies included as CTEs."""
    queries = dict(_load_sql_definitions())
    for source, alias in re.findall(
        r"^-- reads (\w+) as (\w+)$", queries[name], re.MULTILINE
    ):
        queries[alias] = f"-- uses: {source}\nSELECT * FROM {source}"
    deps, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        deps[cte_name] = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)$", queries[cte_name], re.MULTILINE)),
        )
        pending += [dep for dep in deps[cte_name] if dep not in deps]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]}\n)"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/*.sql")
    }
