"""Plain-SQL statements of the results of the jobs that have one.

Each ``sql/<job>.sql`` states, over the landed tables, what the job of the same
name returns. The tests run them in DuckDB and compare. Jobs whose result needs
the extract-by-extract passenger history, an estimate, or a learned model have
no file; they are tested against brute-force folds or error bounds instead.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    folder = resources.files("hangar.plans") / "sql"
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
