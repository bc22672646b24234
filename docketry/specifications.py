"""Reference DuckDB SQL that defines each query's expected result for the tests.

A query's SQL is in ``sql/<query>.sql`` in the query's package. Shared subqueries are in
``operators/sql`` and are included with ``{{step parameter=value ...}}``.
"""

from __future__ import annotations

import re
import shlex
from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE / "operators" / "sql"


def load_specifications() -> dict[str, str]:
    """Load all reference SQL with includes expanded, keyed by query name."""
    files = (
        path
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    )
    return {
        path.stem: _expand_includes(path.read_text(encoding="utf-8")) for path in files
    }


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match[str]) -> str:
        name, *arguments = shlex.split(match[1])
        template = Template(
            (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        )
        return f"({_expand_includes(template.substitute(dict(pair.split('=', 1) for pair in arguments)))})"

    return re.sub(r"\{\{(.+?)\}\}", render_include, sql, flags=re.DOTALL)
