"""DuckDB reference queries that specify what the jobs compute. Each is in the ``sql`` directory next to its job."""

import re
from pathlib import Path

STATEMENTS = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining any statements it selects from as subqueries."""

    def inline_subquery(match: re.Match) -> str:
        return (
            f"FROM ({load_statement(match[1])})" if match[1] in STATEMENTS else match[0]
        )

    return re.sub(
        r"FROM (\w+)", inline_subquery, STATEMENTS[name].read_text(encoding="utf-8")
    )
