"""Load the `.sql` files that define each query's expected result in plain DuckDB SQL.

Each file is stored next to the query it describes. It is a reference implementation that ignores
scalability, and serves as both a precise specification and an independent check of the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql(name: str, extra_package_dir: Path = _PACKAGE_DIR) -> str:
    """Load the SQL that computes `name` from views named after the source tables.

    Each `${other}` placeholder is expanded to that statement as a subquery. `extra_package_dir` is
    an additional package to search, whose statements may reference the ones in this package.
    """
    sql_paths = {
        path
        for root in (_PACKAGE_DIR, extra_package_dir)
        for path in root.glob(f"*/{name}.sql")
    }
    if len(sql_paths) != 1:
        raise LookupError(
            f"expected one SQL statement named {name}, found {len(sql_paths)}"
        )
    sql = sql_paths.pop().read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1], extra_package_dir)})", sql
    )
