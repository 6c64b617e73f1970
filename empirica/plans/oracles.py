"""Reference SQL of the jobs that have a closed SQL form.

Each ``<job>.sql`` file beside the job modules states in DuckDB SQL what
the job returns, over the raw tables registered as views under their own
names.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    pkg = resources.files("empirica.plans")
    return {entry.name[:-4]: entry.read_text() for entry in pkg.iterdir()
            if entry.name.endswith(".sql")}
