"""Loader for the reference SQL implementations of the queries.

Each `sql/<name>.sql` file defines the expected result of the adjacent function `<name>`, in
DuckDB's dialect, over views named after the input tables. The tests compare the two results. An
`${other}` placeholder in a file expands to the contents of `other.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Return the contents of `<name>.sql` with its placeholders expanded recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {
            placeholder: load_statement(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
