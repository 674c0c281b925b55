"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the job it describes and reads the raw tables as views named after
them (``device_events``, ``landing_lines``, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
