"""Load the reference SQL definitions stored alongside the jobs.

A definition is a DuckDB query that specifies a job's output, written for clarity rather than
scale. It documents the job, and the tests compare their results. A `{{name}}` placeholder
references another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _find_sql_files()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables by inlining referenced definitions."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_definition_sql(match[1])})",
        template,
    )
