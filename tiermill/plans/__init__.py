"""Spark jobs, organized into one package per dataset.

A job takes a Spark session and paths, and returns a DataFrame. ``data_dir`` is a directory of
Parquet tables named ``<table>.parquet``. If an optional ``target`` is omitted, output goes to the
run's scratch directory. Counts and other diagnostics are reported through ``logging`` at INFO.

Each package's ``sql`` directory holds a DuckDB reference query for every exactly specified result.
The tests compare job output against those queries.
"""

from __future__ import annotations

from importlib.resources import files


def get_check_sql(package: str, job_name: str) -> str:
    """Return the DuckDB reference query for ``job_name`` in the fully qualified ``package``."""
    return files(package).joinpath("sql", f"{job_name}.sql").read_text(encoding="utf-8")
