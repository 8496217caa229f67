"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each statement is named after its job and stored in the adjacent ``sql`` folder. The statements favor
clear correctness over performance, and the tests compare every job's output against them. A statement may
select from the source tables, from other statements, and from the shared queries in ``sql/shared``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent


@cache
def _load_statements(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return list(_load_statements("*/sql/*.sql"))


def build_sql_definition(job: str) -> str:
    """Build a job's query with its transitive dependencies as CTEs, so it requires only the source tables."""
    statements = _load_statements("*/sql/**/*.sql")

    def resolve_dependencies(name: str) -> list[str]:
        references = [
            identifier
            for identifier in re.findall(r"(?:FROM|JOIN|,)\s+(\w+)", statements[name])
            if identifier in statements
        ]
        return [
            *(
                dependency
                for reference in references
                for dependency in resolve_dependencies(reference)
            ),
            name,
        ]

    ctes = ",\n".join(
        f"{name} AS (\n{statements[name]})"
        for name in dict.fromkeys(resolve_dependencies(job))
    )
    return f"WITH {ctes}\nSELECT * FROM {job}"
