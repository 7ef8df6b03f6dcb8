"""Independent reference implementations of the queries in DuckDB SQL.

The statements in `sql/` favor naive approaches (self-joins, dense zero fill, whole-group windows),
so comparing against them validates the Spark optimizations. They read the input tables by name.
A first line `-- uses: a, b` includes the statements `a` and `b` as CTEs with those names, and
`$white_space` expands to all the characters that are stripped from submitted text.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"
_WHITE_SPACE = " || ".join(
    f"chr({code})" for code in range(0x3001) if chr(code).isspace()
)


def statement_names() -> set[str]:
    """Return the names of all SQL statements, both full queries and helper CTEs."""
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            dependencies, _, sql = sql.removeprefix(_DEPENDENCY_PREFIX).partition("\n")
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    definitions = ",\n".join(ctes.values()).replace("$white_space", _WHITE_SPACE)
    return f"WITH {definitions}\nSELECT * FROM {name}"
