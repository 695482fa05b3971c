"""Reference SQL queries for validating Spark job results against another engine.

The queries live in the ``sql`` directories next to the jobs, use the DuckDB dialect, and favour
clarity over performance. A ``$name`` placeholder expands to the named definition as a subquery.
"""

from functools import cache
from importlib.resources import files
from string import Template

_PACKAGES = ("dockledger.plans", "dockledger.streaming")


@cache
def _load_templates() -> dict[str, Template]:
    return {
        entry.name.removesuffix(".sql"): Template(entry.read_text(encoding="utf-8"))
        for package in _PACKAGES
        for entry in (files(package) / "sql").iterdir()
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of all job definitions and their shared subqueries."""
    return sorted(_load_templates())


def render_sql(name: str) -> str:
    """Render a definition as a self-contained query over the input tables."""
    template = _load_templates()[name]
    return template.substitute(
        {ref: f"({render_sql(ref)})" for ref in template.get_identifiers()}
    )
