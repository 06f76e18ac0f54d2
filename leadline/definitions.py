"""Reference DuckDB SQL that defines the expected result of each query.

Each package keeps these definitions in its `sql` folder. They assume the default settings, the
tracker's tables as views and a UTC session, and are not written to scale. Tests compare the Spark jobs
against them. A `-- uses: a, b` header on the first line lets a definition query others as tables.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.*)")


def load_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load all definitions as self-contained SQL statements, keyed by name."""
    files = (
        path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in files}
    return {name: _build_statement(name, sql_by_name) for name in sql_by_name}


def _build_statement(name: str, sql_by_name: Mapping[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> list[str]:
    header = _USES_PATTERN.match(sql_by_name[name])
    direct_deps = header[1].split(", ") if header else []
    all_deps = [
        cte for dep in direct_deps for cte in _resolve_dependencies(dep, sql_by_name)
    ]
    return list(dict.fromkeys([*all_deps, name]))
