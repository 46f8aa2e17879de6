"""Reference implementations of the queries in plain DuckDB SQL over the tables of a data folder.

The statements are in each package's ``sql`` folder. They are written for clarity, not for scale, and the
tests compare the Spark jobs against them. ``${package/name}`` inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the statement ``package/name``, recursively inlining the statements it references."""
    package, statement = name.split("/")
    sql = (
        files(f"rollbook.{package}")
        .joinpath("sql", f"{statement}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+/\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
