"""Neighbours and running maxima inside per-key sequences, safe under skew.

Many questions about a dimension compare a version with the one before it
(same natural key, next smaller version id). A plain window
``partitionBy(key).orderBy(version)`` sends every row of a key to one task,
and one source key can hold a large share of all rows. Here each key's sequence
is cut into segments of about ``SEGMENT_ROWS`` rows. The cuts are rows of the
key itself, picked by a hash of their order value, so they lie where the key's
rows lie and come out the same whenever a task runs again. The window runs per
(key, segment); a table with one row per segment carries values across the cuts.

Every key is treated alike. One with few rows has no cut and is one segment;
if no key has a cut, adaptive execution finds the table of cuts empty and
drops the joins with it, which leaves the plain window. A load chains several
scans, so it looks for long keys first (:func:`found_cuts`) and plans plain windows
with one shuffle for all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.plans.runtime import stored

SEGMENT_ROWS = 1 << 20  # mean rows per segment
# Loads hold several windows over wide rows in memory at once, so their segments are shorter by this factor.
LOAD_FACTOR = 16
TASK_ROWS = 1 << 18  # rows that a task of a load sorts in memory at a time


def sequence_cuts(df: DataFrame, key: str, order: str, segment_rows: int | None = None) -> DataFrame:
    """Per key with cuts: ``key`` and ``_sq_cuts``, the sorted order values that end a segment.

    One order value in ``segment_rows`` (default ``SEGMENT_ROWS``) is a cut, so by default the table holds about 8 MB
    for 10^12 rows, however they spread over keys. That makes it fit to broadcast.
    """
    cut = F.pmod(F.xxhash64(F.col(order).cast("long")), F.lit(segment_rows or SEGMENT_ROWS)) == 0
    return (df.where(F.col(key).isNotNull() & cut).groupBy(key)
            .agg(F.sort_array(F.collect_set(F.col(order).cast("long"))).alias("_sq_cuts")))


def load_segment_rows() -> int:
    """Mean rows per segment in loads; keys with fewer rows stay whole."""
    return max(SEGMENT_ROWS // LOAD_FACTOR, 8)


def found_cuts(df: DataFrame, key: str, order: str, segment_rows: int | None = None) -> DataFrame | bool:
    """The :func:`sequence_cuts` of keys with more than ``segment_rows`` rows, or False if there are none.

    Runs jobs over two columns. Short keys that hold a cut by chance are left out,
    so that all but a few long keys keep to plain windows.
    """
    limit = segment_rows or load_segment_rows()
    cuts = sequence_cuts(df, key, order, limit)
    if not cuts.limit(1).count():
        return False
    cuts = stored(cuts, "cuts")
    same = F.col(key) == F.col("_k")
    long = (df.join(F.broadcast(cuts.select(F.col(key).alias("_k"))), same, "left_semi").groupBy(F.col(key).alias("_k")).count()
            .where(F.col("count") > limit))
    cuts = stored(cuts.join(long, same, "left_semi"), "cuts")
    return False if cuts.isEmpty() else cuts


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, about ``TASK_ROWS`` of its ``rows`` to a task, for windows and joins that follow.

    A table that the session's usual partitions hold anyway comes back as it is. In
    larger ones their number grows with the rows, so that the memory of a task does not.
    """
    spark = df.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(-(-rows // TASK_ROWS), *keys) if rows > usual * TASK_ROWS else df


def spread_segments(df: DataFrame, rows: int, key: str, order: str, cuts: DataFrame | bool) -> DataFrame:
    """``df`` with the column of :func:`with_segments`, partitioned by segment as in :func:`spread`.

    So a task holds no more rows of long keys than of others.
    """
    df = df if "_sq_seg" in df.columns else with_segments(df, key, order, cuts)
    return spread(df, rows, key, *([] if cuts is False else ["_sq_seg"]))


def of_long_keys(df: DataFrame, key: str, cuts: DataFrame, long: bool = True) -> DataFrame:
    """Rows of the keys that have cuts, or of all others (with those without a key)."""
    keys = F.broadcast(cuts.toDF("_k", "_sq_cuts").select("_k"))
    return df.join(keys, F.col(key) == F.col("_k"), "left_semi" if long else "left_anti")


def with_segments(df: DataFrame, key: str, order: str, cuts: DataFrame | bool) -> DataFrame:
    """Add ``_sq_seg``, each row's segment: the number of its key's cuts below its order value.

    Scans of one sequence that follow each other share a single shuffle if the
    column is added once before them and kept between them. Without cuts
    (False) ``df`` comes back as it is.
    """
    if cuts is False:
        return df
    steps = F.array(*[F.lit(1 << i) for i in range(29, -1, -1)])
    below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(  # binary search
        F.get("_sq_cuts", n + step - 1) < F.col(order), n + step).otherwise(n))
    seg = F.when(F.col("_sq_cuts").isNull(), F.lit(0)).otherwise(below)
    return df.join(_small(cuts, key), key, "left").select(*df.columns, seg.alias("_sq_seg"))


def _small(cuts: DataFrame, key: str) -> DataFrame:
    return F.broadcast(cuts.toDF(key, "_sq_cuts"))


def _row(order: str, cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in [order, *cols]])


def scan_key_sequence(
    df: DataFrame,
    key: str,
    order: str,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    max_before: Sequence[str] = (),
    first: Sequence[str] = (),
    max_all: Sequence[str] = (),
    *,
    cuts: DataFrame | bool | None = None,
) -> DataFrame:
    """Add neighbour and running-maximum columns per ``key`` ordered by ``order``.

    * ``prev_<c>`` for ``c`` in ``prev`` (plus ``prev_<order>``): the values of
      the preceding row, NULL on the first row of a key;
    * ``next_<c>`` for ``c`` in ``nxt`` (plus ``next_<order>``): the following row;
    * ``max_before_<c>`` for ``c`` in ``max_before``: the largest non-NULL value
      among all earlier rows of the key;
    * ``first_<c>`` for ``c`` in ``first``: the value on the key's first row;
    * ``max_all_<c>`` for ``c`` in ``max_all``: the largest non-NULL value of the key.

    ``order`` is an integral column, unique within a key except between exact
    copies of one row (which are then neighbours). ``cuts`` may pass the
    :func:`sequence_cuts` of the rows that ``df`` was made from, which saves
    computing ``df`` once more to find them; any cuts give the same result.
    False says that there are none (see :func:`found_cuts`).
    A ``_sq_seg`` column from :func:`with_segments` is used and kept.
    """
    if cuts is None:
        cuts = sequence_cuts(df, key, order)
    segmented = df if "_sq_seg" in df.columns else with_segments(df, key, order, cuts)

    w = Window.partitionBy(key, *(["_sq_seg"] if cuts is not False else [])).orderBy(order)
    segments = Window.partitionBy(key).orderBy("_sq_seg")
    earlier = (Window.unboundedPreceding, -1)
    upto = (Window.unboundedPreceding, Window.currentRow)
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    # Per result: the value within the segment, the segment's own
    # contribution to others, and what reaches a segment from the others.
    inside, ends, across, out = [], [], {}, []
    if prev:
        inside.append(F.lag(_row(order, prev)).over(w).alias("_sq_p"))
        ends.append(F.max_by(_row(order, prev), order).alias("_sq_tail"))
        across["_sq_xp"] = F.lag("_sq_tail").over(segments)
        out += [F.coalesce("_sq_p", "_sq_xp")[c].alias(f"prev_{c}") for c in [order, *prev]]
    if nxt:
        inside.append(F.lead(_row(order, nxt)).over(w).alias("_sq_n"))
        ends.append(F.min_by(_row(order, nxt), order).alias("_sq_head"))
        across["_sq_xn"] = F.lead("_sq_head").over(segments)
        out += [F.coalesce("_sq_n", "_sq_xn")[c].alias(f"next_{c}") for c in [order, *nxt]]
    for c in max_before:
        inside.append(F.max(c).over(w.rowsBetween(*earlier)).alias(f"_sq_m_{c}"))
        ends.append(F.max(c).alias(f"_sq_top_{c}"))
        across[f"_sq_xm_{c}"] = F.max(f"_sq_top_{c}").over(segments.rowsBetween(*earlier))
        out.append(F.greatest(f"_sq_m_{c}", f"_sq_xm_{c}").alias(f"max_before_{c}"))
    if first:
        inside.append(F.first(_row(order, first)).over(w.rowsBetween(*upto)).alias("_sq_f"))
        ends.append(F.min_by(_row(order, first), order).alias("_sq_start"))
        across["_sq_xf"] = F.first("_sq_start").over(segments.rowsBetween(*upto))
        out += [F.coalesce("_sq_xf", "_sq_f")[c].alias(f"first_{c}") for c in first]
    for c in max_all:
        inside.append(F.max(c).over(w.rowsBetween(*whole)).alias(f"_sq_a_{c}"))
        ends.append(F.max(c).alias(f"_sq_all_{c}"))
        across[f"_sq_xa_{c}"] = F.max(f"_sq_all_{c}").over(segments.rowsBetween(*whole))
        out.append(F.greatest(f"_sq_a_{c}", f"_sq_xa_{c}").alias(f"max_all_{c}"))

    rows = segmented.select("*", *inside)
    if cuts is False:
        return rows.withColumns({c: F.lit(None) for c in across}).select(*df.columns, *out)
    carried = (segmented.join(_small(cuts, key), key, "left_semi").groupBy(key, "_sq_seg").agg(*ends)
               .select(key, "_sq_seg", *[v.alias(c) for c, v in across.items()]))
    return rows.join(carried, [key, "_sq_seg"], "left").select(*df.columns, *out)
