"""Small helpers for columns that operators make on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, lengthened until no column of ``df`` bears them."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def own_columns(df: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``df``, whatever their names hold."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c not in without]
