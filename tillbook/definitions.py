"""Reference SQL definitions of job results.

Each query lives in the `sql` folder of the package that implements it. The queries target DuckDB, read from
views named after the tables, and favour clarity over speed. Tests validate job output against them.
A `${name}` placeholder expands to the query of that name.
"""

from pathlib import Path
from string import Template


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a reference query. Approximations and model outputs have no exact definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the query for a job or shared intermediate result, expanding placeholders recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
