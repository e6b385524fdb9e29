"""Scalar column expressions.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def normalize_name(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces, then lowercase.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break
    spaces survive, and ``lower`` uses the locale-independent Unicode
    mapping. NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def same_state(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when every column is equal between two aliased sides, NULL
    equal to NULL and to nothing else."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: NULL differs from every value but not from NULL."""
    return ~a.eqNullSafe(b)


def format_ts(c: Column | str) -> Column:
    """Timestamp as text with six fraction digits (NULL stays NULL)."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    # Not date_format: it would shift zoneless times that the session's zone skips.
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def _field_text(c: str, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return format_ts(c)
    return F.col(c).cast("string")


def state_fingerprint(columns: Iterable[tuple[str, str]]) -> Column:
    """MD5 of the given ``(column, type)`` fields.

    Each field is written as ``N`` when NULL or ``V<length>:<text>`` when
    set, so NULL never equals a stand-in value and adjacent fields cannot
    run together ((1, 23) differs from (12, 3)).
    """
    parts = []
    for c, dtype in columns:
        text = _field_text(c, dtype)
        parts.append(
            F.when(F.col(c).isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.md5(F.concat(*parts))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if inverted)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def lifetime_seconds(start: str, end: str, tick_micros: int = 1) -> Column:
    """Length of an interval with both ends included, in seconds."""
    return (micros_between(start, end) + F.lit(tick_micros)) / F.lit(1_000_000.0)
