"""DuckDB reference queries for the output of each job with its default parameters.

The ``.sql`` file next to a job implements the same logic as simply as possible, without regard for scale, and the tests
compare the two. A file declares its dependencies in a ``-- uses:`` line. A name with a suffix such as
``_as_of_2024_11_30`` refers to that query run on the rows synced through that date, using it as the current date.
"""

import re
from pathlib import Path

from tillhouse.dates import TODAY
from tillhouse.sources.declared import SOURCE_COLUMNS, SYNCED_AT_COLUMN

SQL_FILES = {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def plain_sql(name: str) -> str:
    """Build a self-contained query over the eight raw tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    if name in SQL_FILES:
        return SQL_FILES[name].read_text(encoding="utf-8")
    base_name, as_of_date = name.split("_as_of_")
    as_of_date = as_of_date.replace("_", "-")
    source_ctes = ", ".join(
        f"{table} AS (FROM {table} WHERE {SYNCED_AT_COLUMN}::DATE <= '{as_of_date}')"
        for table in SOURCE_COLUMNS
    )
    return f"WITH {source_ctes}\nFROM ({plain_sql(base_name).replace(str(TODAY), as_of_date)})\n"


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = (
        re.findall(r"^-- uses:(.*)$", _text(name), re.MULTILINE)
        if name in SQL_FILES
        else []
    )
    dependencies = re.findall(r"\w+", " ".join(uses_lines))
    return list(
        dict.fromkeys(
            [
                cte_name
                for dependency in dependencies
                for cte_name in _resolve_dependencies(dependency)
            ]
            + [name]
        )
    )
