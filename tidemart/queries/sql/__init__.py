"""Independent DuckDB reference SQL that computes expected query results from the input tables.

Each file is named for what it computes; `parts/` holds those used only by other files. `{{name}}`
includes `name.sql` as a subquery. Surrogate keys are omitted because their values are unspecified.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a SQL file by name and expand its subquery placeholders."""
    query_file, part_file = (
        files(__name__) / path for path in (f"{name}.sql", f"parts/{name}.sql")
    )
    return expand_subqueries(
        (query_file if query_file.is_file() else part_file).read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the corresponding subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
