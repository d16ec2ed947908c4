"""Reference SQL (DuckDB dialect) that the tests validate query results against.

The statements favor clarity and correctness over performance. They reference tables by name and
can include another statement with ``${name}``.
"""

import re
from pathlib import Path

SPECIFICATIONS = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_specification(name: str) -> str:
    """Return the SQL for the query or intermediate result ``name``, with includes expanded."""
    sql = SPECIFICATIONS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"\n{load_specification(match[1])}", sql
    )
