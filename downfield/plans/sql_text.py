"""Plain SQL statements of what some jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file states a job's result over the raw tables
(registered as views named pbp, schedules, players, teams, ...) in portable
SQL. They are used to check the jobs independently of Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()
