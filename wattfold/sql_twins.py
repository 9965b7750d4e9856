"""DuckDB reference queries that reproduce each job's output.

The queries are stored in a `sql` folder next to each job's code. They are deliberately naive, using
range joins and full-history windows, to validate the Spark plans independently. A `{{name}}`
placeholder expands to the named query as a subquery. NaN is detected with `isfinite`, because DuckDB
optimizes `isnan` away when a Parquet file's statistics omit NaN.
"""

import re
from functools import cache
from pathlib import Path


@cache
def twin_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def build_equivalent_sql(name: str) -> str:
    """Return the fully expanded reference query, which reads views named after the input tables."""
    template = twin_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_equivalent_sql(match[1])})",
        template,
    )
