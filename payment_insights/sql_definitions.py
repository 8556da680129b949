"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each job with an exact result has a `.sql` file of the same name next to its code. The query is
written for clarity rather than scale, and the tests validate the job's output against it.

Two macros keep the files short. A `-- uses: a, b` line includes other definitions as CTEs with
those names. `rounded(n, d)` divides two integers and rounds to two decimal places, half away
from zero; DuckDB's native division uses doubles and would lose cent precision.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_ROUNDED_MACRO_PATTERN = re.compile(r"\brounded\(([^(),]+), ([^(),]+)\)")
_ROUNDED_MACRO_EXPANSION = (
    r"CAST(CAST(sign(\1) * sign(\2)"
    r" * ((200::HUGEINT * abs(\1) + abs(\2)) // nullif(2::HUGEINT * abs(\2), 0))"
    r" AS DECIMAL(35,0)) * 0.01 AS DECIMAL(38,2))"
)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_sql_definition(name: str) -> bool:
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return a self-contained query with macros expanded and dependencies inlined as CTEs.

    The query expects views with the same names as the source tables.
    """
    query = _ROUNDED_MACRO_PATTERN.sub(
        _ROUNDED_MACRO_EXPANSION, _files()[name].read_text(encoding="utf-8")
    )
    dependencies = [
        dep.strip() for line in _USES_PATTERN.findall(query) for dep in line.split(",")
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_definition(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
