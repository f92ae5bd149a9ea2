"""Reference SQL definitions of the job outputs.

Each job with an exact result has a ``.sql`` file next to it that defines the result in DuckDB's
dialect, written for clarity rather than scale. The tests validate the jobs against these queries.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the dataset ``name`` has a SQL definition."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the SQL for the dataset ``name``, expanded to reference only the input tables."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each ``$name`` in ``statement`` with that dataset's definition as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"({load_definition(name)})" for name in template.get_identifiers()}
    )
