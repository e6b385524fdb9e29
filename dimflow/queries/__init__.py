"""Named queries over a folder of warehouse tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a lazy DataFrame. Defaults for
parameters follow the brand dimension's job names; every function also
accepts them as keyword arguments.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns, if one is kept."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
