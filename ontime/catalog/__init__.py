"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``flights``, ``flights_update``, ``airlines``, ``airports``,
``collecting_date`` and the six stored states ``agg_*``) and returns a
DataFrame. Jobs that publish files write them under a fresh folder inside
the session's checkpoint directory. Beside some jobs lies a ``.sql`` file:
the same result stated in plain SQL over views named after the tables,
used by the tests as an independent check.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def job_sql(name: str) -> str:
    """The SQL statement of the job ``name`` (``<name>.sql`` beside this module)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
