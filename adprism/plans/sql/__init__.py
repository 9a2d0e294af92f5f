"""Reference implementations of the queries with exact results, in plain DuckDB SQL over views of the raw tables.

The statements favor simplicity, including all-pairs joins and unpartitioned windows. That makes them
an independent check of the distributed versions, and a precise definition of each result.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(sql_dirs: Sequence[Path] = (SQL_DIR,)) -> dict[str, Path]:
    """Map each statement name to its SQL file, for both queries and their shared dependencies."""
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}


def load_sql(name: str, sql_dirs: Sequence[Path] = (SQL_DIR,)) -> str:
    """Load the statement in NAME.sql, recursively prepending its `-- uses:` dependencies as CTEs."""
    files, statements = find_sql_files(sql_dirs), {}

    def add_statement(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                if dependency not in statements:
                    add_statement(dependency)
        statements[statement_name] = sql

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
