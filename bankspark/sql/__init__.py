"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file here computes one job's result over the raw feeds,
registered as views under their own names, with the default parameters. The
tests compare the Spark jobs with them. ``{name}`` in a file stands for the text
of ``parts/name.sql``, common table expressions that several files share.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    here = resources.files(__name__)
    parts, out = _sql_files(here / "parts"), _sql_files(here)
    for part, text in parts.items():
        out = {name: sql.replace(f"{{{part}}}", text.rstrip("\n")) for name, sql in out.items()}
    return out


def _sql_files(folder) -> dict[str, str]:
    return {item.name[:-4]: item.read_text(encoding="utf-8") for item in folder.iterdir() if item.name.endswith(".sql")}
