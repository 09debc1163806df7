"""SQL statements that state what some jobs return, for checking them.

Each ``<job>.sql`` file beside a plan module is a plain SQL query over the
input tables, registered as views under their table names, with the job's
default parameters written in. It is written for DuckDB, a second engine,
so a job and its SQL share no code. The tests run both and compare rows.
Jobs whose result is approximate, iterative or file-based have none.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("adledger.plans", "adledger.streaming")


def expected_sql(name: str) -> str | None:
    """The SQL stating what job ``name`` returns, or None if it has none."""
    for package in _PACKAGES:
        candidate = resources.files(package) / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    return None


def all_expected_sql() -> dict[str, str]:
    """Every job name with its SQL."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
