"""Reference DuckDB SQL that independently defines the expected results of the exact queries.

``sql/<name>.sql`` references the input tables by name. A ``$other`` placeholder is expanded to
the statement in ``other.sql`` as a subquery.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for the query ``name``."""
    return (SQL_FOLDER / f"{name}.sql").exists()


def expected_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Return the expanded SQL for ``name``, searching ``sql_dir`` and then ``SQL_FOLDER``."""
    source_dir = sql_dir if (sql_dir / f"{name}.sql").exists() else SQL_FOLDER
    template = (source_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{expected_sql(match[1], sql_dir)})", template
    )
