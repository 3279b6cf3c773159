"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each package keeps its statements in a ``sql`` folder. They are deliberately unoptimised, so they
serve as a readable specification and an independent check of the Spark jobs. A statement can
reference another by its file name, as if it were a table.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load all SQL statements by name, each with its dependencies included as CTEs."""
    statements = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }
    return {name: _with_dependency_ctes(name, statements) for name in statements}


def _with_dependency_ctes(name: str, statements: Mapping[str, str]) -> str:
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = sorted(
                statements.keys() & _TABLE_NAME_PATTERN.findall(statements[current])
            )
            pending.extend(dependencies[current])
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]}\n)" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
