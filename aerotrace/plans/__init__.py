"""Named jobs and the reference SQL that states what several of them return.

Each job is a function ``(spark, tables_dir) -> DataFrame``.  A ``NAME.sql``
file beside the jobs gives the same result in plain SQL over the input
tables registered as views (``ontime``, ``airports``, ``state_shapes``,
``airport_merges``); the tests run both and compare.  Lines ``@NAME@`` in a
file stand for the shared fragment ``NAME_cte.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent

_FRAGMENT = re.compile(r"@([a-z_]+)@")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_cte")
    )


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its fragments expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        return (SQL_DIR / f"{match.group(1)}_cte.sql").read_text().strip()

    while _FRAGMENT.search(text):
        text = _FRAGMENT.sub(expand, text)
    return text
