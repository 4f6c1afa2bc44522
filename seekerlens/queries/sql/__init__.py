"""Reference SQL for the queries. Used by the tests and not installed with the package."""

from pathlib import Path

# A SQL file declares its dependencies on lines with this prefix. A ``table=definition``
# entry overrides an input table with that definition for all subsequent entries.
_USES_DIRECTIVE = "-- uses:"


def sql_definition(name: str) -> str:
    """Build one DuckDB query over the input tables from ``<name>.sql`` and its dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    if "=" in name:
        table, override = name.split("=")
        return {table: sql_definition(override)}
    sql = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    definitions = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                definitions.update(_load_with_dependencies(dependency))
    return {**definitions, name: sql}
