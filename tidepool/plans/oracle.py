"""Plain-SQL statements of what some jobs return, used to cross-check them.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered as
views under their table names.  It states the job's result independently of
the Spark plan (no shared code), for jobs whose rules plain SQL can express.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its SQL text."""
    folder = resources.files("tidepool.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
