"""Reference DuckDB SQL statements that define each job's expected output. Tests compare the jobs against them.

Each statement is a ``.sql`` file named after its result. A statement declares its dependencies on the first line,
as ``-- uses: a, b``, and queries them as tables.
"""

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)

_USES_DIRECTIVE = "-- uses:"


def list_statement_names(sql_dirs: Sequence[Path] = SQL_FOLDERS) -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files(sql_dirs))


def load_statement(name: str, sql_dirs: Sequence[Path] = SQL_FOLDERS) -> str:
    """Load a statement as a single query, with its dependencies inlined as common table expressions."""
    sql = _find_sql_files(sql_dirs)[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    dependencies, _, body = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
    ctes = (
        f"{dep} AS (\n{load_statement(dep, sql_dirs)})"
        for dep in dependencies.replace(",", " ").split()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n"


def _find_sql_files(sql_dirs: Sequence[Path]) -> dict[str, Path]:
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}
