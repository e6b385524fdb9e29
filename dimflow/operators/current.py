"""Type 1 current table: one row per entity, refreshed from the history.

The refresh is an upsert by surrogate key of the open versions made after
the current job's watermark. The watermark is a scalar, so the batch filter
reaches the history scan as a pushed-down predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.columns import same_state
from dimflow.operators.history import open_versions
from dimflow.spec import BRAND, DimensionSpec


def current_rebuild(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """One row per open version, cut to the current table's columns."""
    return open_versions(history, spec).select(*spec.current_columns)


def current_delta(history: DataFrame, mark: int, spec: DimensionSpec = BRAND) -> DataFrame:
    """Open versions made after batch ``mark``; with -1 a full snapshot."""
    return (history.where(spec.is_open() & (F.col(spec.batch) > F.lit(mark)))
            .select(*spec.current_columns))


def scd1_refresh(current: DataFrame, history: DataFrame, mark: int,
                 spec: DimensionSpec = BRAND) -> DataFrame:
    """Replace the refreshed entities by surrogate key, insert new ones, keep the rest.

    Current rows without history, and stale rows whose key no open version
    carries, survive.
    """
    delta = current_delta(history, mark, spec)
    sk = spec.surrogate_key
    kept = current.join(delta.select(sk), sk, "left_anti")
    return kept.select(*spec.current_columns).unionByName(delta)


def revised_rows_with_delta(current: DataFrame, history: DataFrame, mark: int,
                            spec: DimensionSpec = BRAND) -> DataFrame:
    """The legacy staging output: each current row once per closed version at
    or below ``mark`` with its surrogate key, plus the delta. Duplicates stay.
    A version without an end time counts as neither closed nor open."""
    sk = spec.surrogate_key
    closed = (history.where(~spec.is_open() & (F.col(spec.batch) <= F.lit(mark)))
              .select(sk))
    part1 = current.join(closed, sk, "inner").select(*spec.current_columns)
    return part1.unionByName(current_delta(history, mark, spec))


def current_history_reconcile(current: DataFrame, history: DataFrame,
                              spec: DimensionSpec = BRAND) -> DataFrame:
    """Surrogate keys where the current table and the open versions disagree.

    Issues: ``missing_current``, ``no_history``, ``not_open`` and ``differs``
    (the current row equals no open version with its key, NULL equal to NULL).
    """
    sk, nk = spec.surrogate_key, spec.natural_key
    is_open = F.coalesce(spec.is_open(), F.lit(False))
    hist = history.groupBy(sk).agg(
        F.max(is_open.cast("int")).alias("_has_open"),
        F.min(F.when(spec.is_open(), F.col(nk))).alias("_open_nk"),
    )
    cols = [c for c in spec.current_columns if c != sk]
    o = open_versions(history, spec).select(sk, *[F.col(c).alias(f"_o_{c}") for c in cols])
    matched = (current.join(o, sk).groupBy(sk)
               .agg(F.max(same_state("", "_o_", cols).cast("int")).alias("_matched")))
    cur = current.select(sk, F.col(nk).alias("_cur_nk"), F.lit(True).alias("_cur"))
    j = cur.join(hist, sk, "full").join(matched, sk, "left")
    issue = (F.when(F.col("_cur") & F.col("_has_open").isNull(), F.lit("no_history"))
             .when(F.col("_cur").isNull() & (F.col("_has_open") == 1), F.lit("missing_current"))
             .when(F.col("_cur") & (F.col("_has_open") == 0), F.lit("not_open"))
             .when(F.col("_cur") & (F.coalesce(F.col("_matched"), F.lit(0)) == 0), F.lit("differs")))
    return (j.select(sk, F.coalesce(F.col("_cur_nk"), F.col("_open_nk")).alias(nk),
                     issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
