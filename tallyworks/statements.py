"""Reference SQL statements for the job outputs, in DuckDB's dialect.

Each statement is stored in the `sql` folder next to its job and is an independent implementation
that the tests compare the job against. Columns that depend on the current time are omitted. A
statement can declare dependencies on others with a line like `-- uses: staging_build, fact_build`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_statement(name: str) -> str:
    """Load the statement `name`, with its dependencies inlined as CTEs.

    The SQL expects views named after the input tables.
    """
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        dependency.strip()
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for dependency in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
