"""Row-level changes to immutable tables: append, delete by match, update.

Parquet tables cannot be changed in place, so each operation returns the new
table as a frame; the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT ... SELECT``: rows missing a column get NULL, in the target's order."""
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)


def delete_matching(target: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """``DELETE ... USING``: drop target rows that have a match in ``other``."""
    return target.join(other.select(*on).distinct(), list(on), "left_anti")


def update_where(target: DataFrame, condition: Column, values: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``; every assignment sees the old row."""
    return target.withColumns(
        {c: F.when(condition, v).otherwise(F.col(c)) for c, v in values.items()}
    ).select(*target.columns)
