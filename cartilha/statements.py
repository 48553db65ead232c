"""Reference SQL statements for validating job output against a second engine.

Each statement is stored in a ``sql`` folder next to its job, uses DuckDB's dialect, and reads the
raw tables by name. A ``-- uses: a, b`` header declares dependencies, which are included as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all statements, keyed by name, with their transitive dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for path in sorted(folder.glob("*/sql/*.sql"))
    }

    def resolve_lineage(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [*(upstream for dep in deps for upstream in resolve_lineage(dep)), name]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_lineage(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
