"""Column expressions shared by the operators; all are built-in Spark functions."""

from dimflow.functions.columns import (
    differs,
    format_ts,
    lifetime_seconds,
    normalize_name,
    same_state,
    state_fingerprint,
    ts_literal,
)

__all__ = [
    "differs",
    "format_ts",
    "lifetime_seconds",
    "normalize_name",
    "same_state",
    "state_fingerprint",
    "ts_literal",
]
