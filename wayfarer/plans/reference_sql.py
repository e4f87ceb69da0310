"""Reference SQL stating what each batch job returns.

Each file ``sql/<job>.sql`` is a DuckDB query over the input tables
registered as views under their table names (``checkins``, ``cities``,
``tweets``, ``positive_words``, ``negative_words``). It is written for
clarity, not speed: a plain statement of the job's result that the tests
compare with the Spark job on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

REFERENCE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return REFERENCE_SQL[name]
