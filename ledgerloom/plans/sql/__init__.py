"""Plain SQL statements of what some queries return, one ``<query>.sql`` file each.

They are written for DuckDB over the input tables registered as views under
their own names, and serve as an independent statement of each query's
result: the tests run both and compare the rows.  ``{name}`` in a statement
stands for the statement of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    """Every query that has a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL statement of query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: statement(other[1]), text)
