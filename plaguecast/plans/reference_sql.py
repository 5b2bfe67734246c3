"""Plain-SQL statements of what several jobs return, used to test them on a second engine.

Each ``sql/<name>.sql`` file states one result over the source tables registered as
views under their own names.  A first line ``-- uses: alias=name, ...`` makes other
statements available as common table expressions under those aliases.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _raw(name: str) -> str:
    return resources.files("plaguecast.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("plaguecast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with every statement it uses inlined as a CTE."""
    ctes: dict[str, str] = {}

    def expand(n: str) -> str:
        text = _raw(n)
        m = _USES.search(text)
        if m:
            for pair in m.group(1).split(","):
                alias, dep = (p.strip() for p in pair.split("="))
                if alias not in ctes:
                    ctes[alias] = f"SELECT * FROM (\n{expand(dep)}\n) AS {alias}_body"
        return text

    body = expand(name)
    if not ctes:
        return body
    with_clause = ",\n".join(f"{alias} AS (\n{sql}\n)" for alias, sql in ctes.items())
    return f"WITH {with_clause}\nSELECT * FROM (\n{body}\n) AS result"
