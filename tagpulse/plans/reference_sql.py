"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file in ``sql/`` is named after the query it restates and runs over
views named after the forum tables; ``{{name}}`` stands for another file's
query. Tests compare every query with its file.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    folder = resources.files("tagpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files("tagpulse.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda part: load(part[1]), text)
