"""DuckDB SQL reference implementations of the relational jobs, written against the input tables.

The queries favour readability over scalability. The tests compare job output with their results.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `$other` placeholder with `other.sql` as a subquery."""
    template = Template((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: f"(\n{load_statement(identifier)})"
            for identifier in template.get_identifiers()
        }
    )
