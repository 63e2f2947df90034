"""Ready-made jobs over a folder of Parquet tables, one function per query.

Each job takes ``(spark, data_dir)``. Where a job's result can be stated in
SQL, the statement sits in ``sql/<name>.sql`` beside the jobs; it runs on
DuckDB over the same tables (registered as views under their names) and
serves as an independent check of the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``sql/<name>.sql`` next to the jobs."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
