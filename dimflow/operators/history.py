"""Type 2 history: conform raw captures, detect real changes, chain versions.

The default rules load a set of batches in one pass:

1. captures of the batches, exact repeats once (rows equal in version id are
   copies of one capture);
2. *bad* captures are set aside: a NULL ``updated_at``, or one at or before
   the latest ``updated_at`` of the brand's earlier captures (its open version
   and the captures of the batches with a smaller version id);
3. a brand's captures from batches at or below its open version's batch are
   replays and are skipped;
4. per brand, the open version and its captures ordered by version id; a
   capture whose state equals the preceding row's is a repeat and is dropped;
5. brands with captures left are re-chained: surrogate key from the open
   version (else the first capture's version id), each version ends one tick
   before the next begins, the last stays open.

The plan is one lineage of three windows over the natural key (bad rows,
repeats, chaining). Only the open versions of brands that the batches deliver
take part; all other open versions and the closed ones never change and bypass
the windows. A brand without a real change keeps its rows exactly, even if it
has several open versions. The windows are skew-safe (see :mod:`dimflow.operators.sequence`).

The ``*_sql_mode`` functions reproduce the legacy warehouse's one-batch SQL load
instead: a capture is compared with the open version only, the surrogate key
passes along one step, and bad rows and replays are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.columns import normalize_name, same_state
from dimflow.operators.sequence import found_cuts, of_long_keys, scan_key_sequence, spread, spread_segments, with_segments
from dimflow.plans.runtime import stored
from dimflow.sources.tables import HISTORY_SCHEMA
from dimflow.spec import BRAND, DimensionSpec


# ---------------------------------------------------------------- inputs

def batch_rows(raw: DataFrame, batches, spec: DimensionSpec = BRAND) -> DataFrame:
    """Raw rows of the given batches (all when ``batches`` is None), copies kept.

    ``batches`` is a list of batch ids or a small frame with a ``dw_batch_id``
    column; both are bounded by the run log. A list becomes an ``IN`` filter
    that reaches the scan (static partition pruning on a feed partitioned by
    batch); a frame is broadcast into a semi-join (dynamic pruning).
    """
    if batches is None:
        return raw
    if isinstance(batches, (list, tuple, set)):
        return raw.where(F.col(spec.raw_batch).isin(sorted({int(b) for b in batches})))
    b = batches.select(F.col("dw_batch_id").alias(spec.raw_batch)).distinct()
    return raw.join(F.broadcast(b), spec.raw_batch, "left_semi")


def captures_of(raw: DataFrame, batches: "list[int] | DataFrame | None", spec: DimensionSpec = BRAND) -> DataFrame:
    """Distinct captures of the given batches; copies share a version id."""
    return batch_rows(raw, batches, spec).dropDuplicates([spec.raw_version])


def conform(captures: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Shape captures as candidate open versions in the history's columns."""
    src = {h: F.col(c) for c, h in spec.raw_to_history.items()}
    src[spec.name_column] = normalize_name(spec.raw_name)
    src[spec.surrogate_key] = F.col(spec.raw_version)
    src[spec.valid_from] = F.col(spec.updated)
    src[spec.valid_to] = spec.open_end_lit()
    return captures.select(*[(src[c] if c in src else F.col(c)).alias(c)
                             for c in spec.history_columns])


def conform_changes(raw: DataFrame, batches: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """One batch (or set of batches) of raw captures as candidate open versions."""
    return conform(captures_of(raw, batches, spec), spec)


def open_versions(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    return history.where(spec.is_open())


def closed_versions(history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Every row that is not an open version (NULL bounds included)."""
    return history.where(~F.coalesce(spec.is_open(), F.lit(False)))


def detect_changes(conformed: DataFrame, history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Conformed rows whose brand has no open version or differs from every one.

    Equality is null-safe per tracked attribute; matching a closed version
    still counts as a change.
    """
    o = open_versions(history, spec).select(
        F.col(spec.natural_key).alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in spec.tracked])
    cond = (F.col(spec.natural_key) == F.col("_k")) & same_state("", "_o_", spec.tracked)
    return conformed.join(o, cond, "left_anti")


def split_open_versions(history: DataFrame, keys: DataFrame, spec: DimensionSpec = BRAND) -> tuple[DataFrame, DataFrame]:
    """Open versions of the brands in ``keys`` (one column), and those of all other brands."""
    opens = open_versions(history, spec).select(*spec.history_columns)
    keys = keys.toDF("_k").distinct()
    same = F.col(spec.natural_key).eqNullSafe(F.col("_k"))
    return opens.join(keys, same, "left_semi"), opens.join(keys, same, "left_anti")


def versions_to_close(history: DataFrame, changes: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Open versions of the brands that have at least one change."""
    keys = changes.select(spec.natural_key).distinct()
    return (open_versions(history, spec).join(keys, spec.natural_key, "left_semi")
            .select(*history.columns))


# ------------------------------------------------------ bad rows (window 1)

OPEN_FIRST = 1 << 62  # subtracted from an open version's id so it sorts first


def _judged(history: DataFrame, rows: DataFrame, spec: DimensionSpec, cuts: DataFrame | bool,
            judge: bool = True) -> DataFrame:
    """Open versions and conformed raw rows in one sequence per brand.

    Open versions sort before every capture, so one window gives each
    capture its earlier captures' latest ``updated_at`` (open versions
    included), the open version's batch (for replays) and whether it repeats
    the preceding delivery. Adds ``_o``, ``_copy``, ``_open_batch``,
    ``_open_sk`` (the open version's surrogate key) and ``reason`` (bad,
    else NULL; always NULL when ``judge`` is off because bad rows were
    already removed); the rows keep the history's columns.
    """
    key, vid, upd = spec.natural_key, spec.version_id, spec.updated
    u = (open_versions(history, spec).select(*spec.history_columns).withColumn("_o", F.lit(True))
         .unionByName(conform(rows, spec).withColumn("_o", F.lit(False))))
    u = u.withColumns({
        "_ord": F.when(F.col("_o"), F.col(vid) - F.lit(OPEN_FIRST)).otherwise(F.col(vid)),
        "_ob": F.when(F.col("_o"), F.col(spec.batch)),
    })
    u = spread_segments(u, rows.count(), key, "_ord", cuts)
    seq = scan_key_sequence(u, key, "_ord", prev=["_o"], max_before=[upd, "_ob"],
                            first=["_o", spec.surrogate_key], cuts=cuts)
    reason = (F.when(F.col(upd).isNull(), F.lit("null_updated_at"))
              .when(F.col(upd) <= F.col(f"max_before_{upd}"), F.lit("not_later")))
    if not judge:
        reason = F.lit(None).cast("string")
    return seq.select(*spec.history_columns, "_o",
                      (~F.col("_o") & F.coalesce(F.col("prev__ord") == F.col("_ord"), F.lit(False)))
                      .alias("_copy"),
                      F.col("max_before__ob").alias("_open_batch"),
                      F.when(F.col("first__o"), F.col(f"first_{spec.surrogate_key}")).alias("_open_sk"),
                      F.when(~F.col("_o"), reason).alias("reason"))


def bad_change_rows(rows: DataFrame, history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Captures whose times would give empty, inverted or undefined intervals.

    ``rows`` are the raw rows of the batches being loaded (copies allowed).
    Columns ``dw_id, id, dw_batch_id, updated_at, reason``.
    """
    j = _judged(history, rows, spec, found_cuts(rows, spec.raw_key, spec.raw_version))
    return (j.where(~F.col("_copy") & F.col("reason").isNotNull())
            .select(F.col(spec.version_id).alias(spec.raw_version),
                    F.col(spec.natural_key).alias(spec.raw_key),
                    F.col(spec.batch).alias(spec.raw_batch), spec.updated, "reason"))


# ---------------------------------------------------------- default rules

def rechain(history: DataFrame, raw: DataFrame, batches: "list[int] | DataFrame | None",
            spec: DimensionSpec, with_bad: bool = False,
            judge: bool = True, cuts: DataFrame | bool | None = None) -> DataFrame:
    """All open versions plus the kept captures, chained. Column ``_changed``
    marks the rows of brands with a real change; all others are as they were.
    Column ``_old`` marks versions that the history held before.

    All three windows partition by the natural key, so they share one
    shuffle; the later windows only re-sort within partitions. Brands long
    enough to be cut into segments are chained apart from the others. With
    ``with_bad`` the bad captures come along too (conformed, with their
    ``reason``; ``reason`` is NULL on every other row), so a job can write
    the load and its quarantine in one pass.
    """
    rows = batch_rows(raw, batches, spec)
    cuts = found_cuts(rows, spec.raw_key, spec.raw_version) if cuts is None else cuts
    if cuts is False:
        return _rechained(history, rows, spec, with_bad, judge, False)
    short, long = (_rechained(of_long_keys(history, spec.natural_key, cuts, which), of_long_keys(rows, spec.raw_key, cuts, which),
                              spec, with_bad, judge, which and cuts) for which in (False, True))
    return short.unionByName(long)


def _rechained(history: DataFrame, rows: DataFrame, spec: DimensionSpec, with_bad: bool, judge: bool,
               cuts: DataFrame | bool) -> DataFrame:
    """:func:`rechain` for raw ``rows`` of brands that all have cuts, or of brands without any (``cuts`` is False).

    Scans over segments read their rows twice, so what goes into each is stored.
    """
    key, vid, upd = spec.natural_key, spec.version_id, spec.updated

    def kept_once(df: DataFrame, name: str) -> DataFrame:
        return df if cuts is False else stored(df, name)

    rows = kept_once(rows, "long-captures")
    delivered, others = split_open_versions(history, rows.select(spec.raw_key), spec)
    j = kept_once(_judged(kept_once(delivered, "long-open"), rows, spec, cuts, judge), "long-judged")
    cand = j.where(F.col("_o") | (~F.col("_copy") & F.col("reason").isNull()
                                  & (F.col("_open_batch").isNull()
                                     | (F.col(spec.batch) > F.col("_open_batch")))))
    cand = cand.select(*spec.history_columns, "_o", "_open_sk")
    if cuts is not False:  # plain windows keep the partitions they have
        cand = spread_segments(cand, cand.count(), key, vid, cuts)

    seq = scan_key_sequence(cand, key, vid, prev=list(spec.tracked), cuts=cuts)
    kept = (seq.where(F.col("_o") | F.col(f"prev_{vid}").isNull()
                      | ~same_state("prev_", "", spec.tracked))
            .select(*cand.columns))
    kept = kept_once(kept, "long-kept")
    if cuts is not False:
        kept = spread_segments(kept, kept.count(), key, vid, cuts)

    sk = spec.surrogate_key
    seq2 = scan_key_sequence(kept.withColumn("_new", ~F.col("_o")), key, vid,
                             nxt=[upd], first=[sk], max_all=["_new"], cuts=cuts)
    # The surrogate key is the open version's, else the first kept capture's
    # (a new row's key is its own version id); only that first capture of a
    # brand without an open version starts at created_at.
    first_new = F.col("_open_sk").isNull() & (F.col(vid) == F.col(f"first_{sk}"))
    cols = {
        sk: F.coalesce(F.col("_open_sk"), F.col(f"first_{sk}")),
        spec.valid_from: (F.when(F.col("_o"), F.col(spec.valid_from))
                          .when(first_new, F.col(spec.created))
                          .otherwise(F.col(upd))),
        spec.valid_to: (F.when(F.col(f"next_{vid}").isNull(), spec.open_end_lit())
                        .otherwise(F.col(f"next_{upd}") - spec.tick())),
    }
    changed = F.col("max_all__new")
    out = seq2.select(*[(F.when(changed, cols[c]).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
                        for c in spec.history_columns], changed.alias("_changed"), F.col("_o").alias("_old"))
    out = out.unionByName(others.withColumns({"_changed": F.lit(False), "_old": F.lit(True)}))
    if not with_bad:
        return out
    bad = (j.where(~F.col("_copy") & F.col("reason").isNotNull())
           .select(*spec.history_columns, F.lit(False).alias("_changed"), F.lit(False).alias("_old"), "reason"))
    return out.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


def chain_versions(history: DataFrame, raw: DataFrame, batches: "list[int] | DataFrame | None",
                   spec: DimensionSpec = BRAND) -> DataFrame:
    """The versions a load of ``batches`` writes: each changed brand's former
    open version plus its real changes, re-chained. Unchanged brands give
    nothing."""
    return rechain(history, raw, batches, spec).where("_changed").select(*spec.history_columns)


def irregular_brands(rows: DataFrame, history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Brands (natural key) whose captures do not arrive in version-id order.

    A brand is irregular when, among its batches above its open version's
    batch, some batch holds a capture id at or below an id of an earlier
    batch or of its open version. Only such brands can chain differently in
    one pass than batch by batch. Works on one row per (brand, batch).
    """
    rk, v, b = spec.raw_key, spec.raw_version, spec.raw_batch
    n = rows.count()
    per = spread(rows.select(rk, b, v), n, rk, b).groupBy(rk, b).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    per = spread(per, n, rk)
    o = (open_versions(history, spec).groupBy(spec.natural_key)
         .agg(F.max(spec.version_id).alias("_open_id"), F.max(spec.batch).alias("_open_batch"))
         .withColumnRenamed(spec.natural_key, rk))
    per = per.join(spread(o, n, rk), rk, "left").where(F.col("_open_batch").isNull() | (F.col(b) > F.col("_open_batch")))
    w = Window.partitionBy(rk).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    chk = per.withColumn("_top", F.greatest(F.max("_hi").over(w), F.col("_open_id")))
    return chk.where(F.col("_lo") <= F.col("_top")).select(F.col(rk).alias(spec.natural_key)).distinct()


def _batch_ids(batches) -> list[int] | None:
    if batches is None:
        return None
    if isinstance(batches, (list, tuple, set)):
        return sorted({int(b) for b in batches})
    return sorted({int(r[0]) for r in batches.select("dw_batch_id").collect()})


def rechain_exact(history: DataFrame, raw: DataFrame, batches, spec: DimensionSpec = BRAND,
                  with_bad: bool = False, checkpoint=None, marks: bool = False) -> DataFrame:
    """Open versions plus the versions a load of ``batches`` writes (history
    columns, plus ``reason`` with ``with_bad`` and the marks of :func:`rechain` with ``marks``), equal to applying the batches
    one at a time with bad rows judged once over all of them.

    Brands whose captures arrive in version-id order (all, in well-formed
    data) take the one-pass :func:`rechain`. Irregular brands, if any, are
    loaded batch by batch, reading only their own open versions and rows.
    """
    ids = _batch_ids(batches)
    cols = list(spec.history_columns) + (["reason"] if with_bad else []) + (["_changed", "_old"] if marks else [])
    if ids is None or len(ids) <= 1:
        return rechain(history, raw, ids, spec, with_bad).select(*cols)
    rows = batch_rows(raw, ids, spec)
    irr = irregular_brands(rows, history, spec)
    if not irr.limit(1).count():
        return rechain(history, raw, ids, spec, with_bad).select(*cols)
    if checkpoint is None:
        from dimflow.plans.runtime import reliable_checkpoint
        checkpoint = reliable_checkpoint
    nk, rk, v = spec.natural_key, spec.raw_key, spec.raw_version
    irr_raw = irr.withColumnRenamed(nk, rk)
    opens = open_versions(history, spec).select(*spec.history_columns)
    regular = rechain(opens.join(irr, nk, "left_anti").select(*spec.history_columns),
                      raw.join(irr_raw, rk, "left_anti").select(*spec.raw_columns),
                      ids, spec, with_bad).select(*cols)
    raw_irr = raw.join(irr_raw, rk, "left_semi").select(*spec.raw_columns)
    state = checkpoint(opens.join(irr, nk, "left_semi").select(*spec.history_columns))
    bad = bad_change_rows(batch_rows(raw_irr, ids, spec), state, spec)
    clean = raw_irr.join(bad.select(v), v, "left_anti")
    parts = []
    for b in ids:
        step = checkpoint(rechain(state, clean, [b], spec, judge=False)
                          .select(*spec.history_columns))
        state = open_versions(step, spec)
        parts.append(closed_versions(step, spec))
    out = state
    for part in parts:
        out = out.unionByName(part)
    # All versions of these few brands count as changed.
    out = out.withColumns({"_changed": F.lit(True), "_old": F.lit(True)})
    if with_bad:
        out = out.withColumn("reason", F.lit(None).cast("string"))
        bad_rows = conform(batch_rows(raw_irr, ids, spec).dropDuplicates([v]), spec).join(
            bad.select(F.col(v).alias(spec.version_id), "reason"), spec.version_id).withColumns(
            {"_changed": F.lit(False), "_old": F.lit(False)})
        out = out.unionByName(bad_rows.select(*cols))
    return regular.unionByName(out.select(*cols))


def load_rows(history: DataFrame, raw: DataFrame, batches: list[int], spec: DimensionSpec = BRAND,
              judge: bool = True, cuts: DataFrame | bool | None = None) -> DataFrame:
    """What a load of ``batches`` has to store: new and re-chained versions of changed brands, and bad captures.

    ``_old`` marks versions that replace one of the history; bad captures have a
    ``reason``. ``judge`` and ``cuts`` are for single batches, as in :func:`rechain`.
    """
    if len(batches) == 1:
        rows = rechain(history, raw, batches, spec, with_bad=True, judge=judge, cuts=cuts)
    else:
        rows = rechain_exact(history, raw, batches, spec, with_bad=True, marks=True)
    return rows.where(F.col("_changed") | F.col("reason").isNotNull()).drop("_changed")


def load_rows_by_batch(history: DataFrame, raw: DataFrame, batches: list[int], spec: DimensionSpec = BRAND) -> DataFrame:
    """What :func:`load_rows` has to store for each of ``batches`` in turn, from one pass over all of them.

    ``_run`` is the batch whose load stores the row. A version that a later batch
    ends is stored twice: open by its own batch, and ended by that one. Only for
    brands whose captures arrive in version-id order.
    """
    key, vid, b, end = spec.natural_key, spec.version_id, spec.batch, spec.valid_to
    rows = rechain(history, raw, batches, spec, with_bad=True)
    rows = stored(rows.where(F.col("_changed") | F.col("reason").isNotNull()).drop("_changed"), "chained")
    good = rows.where("reason is null").withColumn("_since", F.when(~F.col("_old"), -F.col(b)))  # negative, so that the largest is the first
    cuts = found_cuts(good, key, vid)
    good = spread_segments(good, rows.count(), key, vid, cuts)
    seq = scan_key_sequence(good, key, vid, nxt=[b], max_all=["_since"], cuts=cuts)
    later = ~F.col("_old") & F.coalesce(F.col(f"next_{b}") > F.col(b), F.lit(False))
    own = F.struct(F.when(F.col("_old"), -F.col("max_all__since")).otherwise(F.col(b)).alias("_run"), F.col("_old").alias("_is_old"),
                   F.when(later, spec.open_end_lit()).otherwise(F.col(end)).alias("_end"))
    again = F.struct(F.col(f"next_{b}").alias("_run"), F.lit(True).alias("_is_old"), F.col(end).alias("_end"))
    stores = seq.select(*good.columns, F.inline(F.when(later, F.array(own, again)).otherwise(F.array(own))))
    stores = stores.withColumns({end: F.col("_end"), "_old": F.col("_is_old")}).select(*rows.columns, "_run")
    return stores.unionByName(rows.where("reason is not null").withColumn("_run", F.col(b)))


def scd2_load(history: DataFrame, raw: DataFrame, batches: "list[int] | DataFrame | None",
              spec: DimensionSpec = BRAND) -> DataFrame:
    """The whole history after loading ``batches``, equal to loading them one
    at a time (bad rows judged once over all of them).

    Closed versions and those of brands without a capture stream through; the
    others go through the windows with the new captures and come out re-chained,
    in one pass for every brand whose captures arrive in version-id order.
    """
    r = rechain_exact(history, raw, batches, spec)
    return closed_versions(history, spec).select(*spec.history_columns).unionByName(r)


def scd2_apply_batch(history: DataFrame, raw: DataFrame, batch,
                     spec: DimensionSpec = BRAND) -> DataFrame:
    """The whole history after loading one batch (a one-row frame or a list)."""
    return scd2_load(history, raw, batch, spec)


def scd2_catch_up(history: DataFrame, raw: DataFrame, pending,
                  spec: DimensionSpec = BRAND) -> DataFrame:
    """History after every pending batch, in ascending order.

    Bad rows are judged once over all pending batches against the starting
    history; brands whose captures arrive in version-id order are loaded in
    one pass, any others batch by batch.
    """
    return scd2_load(history, raw, pending, spec)


def history_full_rebuild(raw: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """The whole history from the raw feed alone, starting empty: every batch
    in ascending order, with the catch-up's rules (one pass for brands whose
    captures arrive in version-id order)."""
    empty = raw.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    ids = [r[0] for r in raw.select(spec.raw_batch).distinct().collect()]
    return rechain_exact(empty, raw, ids, spec)


# -------------------------------------------------------------- SQL rules

def rechain_sql_mode(history: DataFrame, rows: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """One batch by the legacy SQL load's rules: the rows it inserts, and the open versions it leaves alone.

    ``rows`` are the batch's raw rows (repeated deliveries allowed). Captures
    that differ from every open version of their brand are changes; these and
    the changed brands' open versions are chained by version id.
    """
    key, vid, upd, sk = spec.natural_key, spec.version_id, spec.updated, spec.surrogate_key
    changes = detect_changes(conform(rows.dropDuplicates([spec.raw_version]), spec), history, spec)
    taken, others = split_open_versions(history, changes.select(key), spec)
    cand = taken.withColumn("_n", F.lit(False)).unionByName(changes.withColumn("_n", F.lit(True)))
    seq = scan_key_sequence(cand, key, vid, prev=[sk], nxt=[upd],
                            cuts=found_cuts(rows, spec.raw_key, spec.raw_version))
    first = F.col(f"prev_{vid}").isNull()
    cols = {
        sk: F.when(first, F.col(sk)).otherwise(F.col(f"prev_{sk}")),
        spec.valid_from: F.when(first & F.col("_n"), F.col(spec.created))
        .otherwise(F.col(spec.valid_from)),
        spec.valid_to: F.when(F.col(f"next_{vid}").isNull(), spec.open_end_lit())
        .otherwise(F.col(f"next_{upd}") - spec.tick()),
    }
    return seq.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in spec.history_columns]), others


def chain_versions_sql_mode(history: DataFrame, raw: DataFrame, batch: DataFrame,
                            spec: DimensionSpec = BRAND) -> DataFrame:
    """Rows the legacy SQL load inserts for one batch: taken-out open versions and new rows."""
    return rechain_sql_mode(history, batch_rows(raw, batch, spec), spec)[0]


def scd2_apply_batch_sql_mode(history: DataFrame, raw: DataFrame, batch: DataFrame,
                              spec: DimensionSpec = BRAND) -> DataFrame:
    """The whole history after one batch by the legacy SQL load's rules."""
    chain, others = rechain_sql_mode(history, batch_rows(raw, batch, spec), spec)
    return closed_versions(history, spec).unionByName(others).unionByName(chain)


def scd2_catch_up_sql_mode(history: DataFrame, raw: DataFrame, batch_ids: Iterable[int],
                           spec: DimensionSpec = BRAND, checkpoint=None,
                           checkpoint_every: int = 1) -> DataFrame:
    """Apply the legacy SQL load's one-batch rules to each batch in ascending order.

    Batch boundaries matter under these rules, so this loops. Only the open
    set is carried from batch to batch: closed versions never change, so each
    step reads the open set and one batch of captures, whatever the size of
    the history. Every ``checkpoint_every`` steps the state is checkpointed
    to cut the lineage.
    """
    spark = history.sparkSession
    if checkpoint is None:
        from dimflow.plans.runtime import reliable_checkpoint
        checkpoint = reliable_checkpoint
    ids = sorted({int(x) for x in batch_ids})
    parts = [closed_versions(history, spec).select(*spec.history_columns)]
    opens = open_versions(history, spec).select(*spec.history_columns)
    if not ids:
        return opens.unionByName(parts[0])
    pending_closed = []
    for i, b in enumerate(ids, 1):
        # A literal batch filter reaches the scan; no per-step broadcast.
        rows = raw.where(F.col(spec.raw_batch) == F.lit(b))
        chain, others = rechain_sql_mode(opens, rows, spec)
        state = chain.unionByName(others)
        if i % checkpoint_every == 0 or i == len(ids):
            # The closed rows of the steps since the last checkpoint ride along,
            # so one write cuts the lineage of both.
            closed_now = closed_versions(state, spec)
            for c in pending_closed:
                closed_now = closed_now.unionByName(c)
            both = checkpoint(open_versions(state, spec).withColumn("_open", F.lit(True))
                              .unionByName(closed_now.withColumn("_open", F.lit(False))))
            opens = both.where(F.col("_open")).drop("_open")
            parts.append(both.where(~F.col("_open")).drop("_open"))
            pending_closed = []
        else:
            opens = open_versions(state, spec)
            pending_closed.append(closed_versions(state, spec))
    out = opens
    for part in parts:
        out = out.unionByName(part)
    return out


def load_preview(history: DataFrame, raw: DataFrame, batches, spec: DimensionSpec = BRAND) -> DataFrame:
    """What loading ``batches`` would do, per batch, without writing anything.

    Columns: ``dw_batch_id, raw_rows, captures, bad_rows, replays, repeats,
    new_versions, brands_changed``. Counts follow the one-pass load: repeated
    deliveries collapse into one capture; bad captures and replays are set
    aside; repeats are captures equal to the preceding kept state.
    """
    key, vid, b = spec.natural_key, spec.version_id, spec.batch
    rows = batch_rows(raw, batches, spec)
    cuts = found_cuts(rows, spec.raw_key, spec.raw_version)
    j = _judged(history, rows, spec, cuts)
    one = ~F.col("_copy")
    bad = one & F.col("reason").isNotNull()
    replay = (one & F.col("reason").isNull() & F.col("_open_batch").isNotNull()
              & (F.col(b) <= F.col("_open_batch")))
    flags = j.where(~F.col("_o")).groupBy(b).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(one.cast("long")).alias("captures"),
        F.sum(bad.cast("long")).alias("bad_rows"),
        F.sum(replay.cast("long")).alias("replays"),
    )
    cand = (j.where(F.col("_o") | (one & F.col("reason").isNull() & ~replay))
            .select(*spec.history_columns, "_o"))
    seq = scan_key_sequence(cand, key, vid, prev=list(spec.tracked), cuts=cuts)
    new = seq.where(~F.col("_o") & (F.col(f"prev_{vid}").isNull()
                                    | ~same_state("prev_", "", spec.tracked)))
    kept = new.groupBy(b).agg(F.count(F.lit(1)).alias("new_versions"),
                              F.count_distinct(key).alias("brands_changed"))
    out = flags.join(kept, b, "left").fillna(0, ["new_versions", "brands_changed"])
    return out.select(
        b, "raw_rows", "captures", "bad_rows", "replays",
        (F.col("captures") - F.col("bad_rows") - F.col("replays") - F.col("new_versions"))
        .alias("repeats"),
        "new_versions", "brands_changed")


# ------------------------------------------- legacy catch-up without a loop

def _legacy_open_states(caps: DataFrame, opens: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per (brand, batch): the open state the legacy load compares the batch with.

    Under the legacy rules a brand's open version after batch b is the newest
    capture of b that differs from the open state before it (or stays put).
    Let A be b's newest capture and B its newest capture whose state differs
    from A's. The new open state is B's when the old one equals A's and B
    exists, else A's. So the choice per batch is one bit, x_b = f_b(x_{b-1}),
    and every f_b is constant, identity or negation: x_b is the value of the
    last constant map, flipped once per negation since. Windows over one row
    per (brand, batch) compute it; a group holds at most one row per batch.
    """
    key, vid, b = spec.natural_key, spec.version_id, spec.batch
    st = F.struct(*[F.col(c) for c in spec.tracked])
    a = caps.groupBy(key, b).agg(F.max_by(F.struct(F.col(vid).alias("id"), st.alias("s")), F.col(vid))
                                 .alias("A"))
    diff = caps.join(a, [key, b]).where(~st.eqNullSafe(F.col("A.s")))
    bb = diff.groupBy(key, b).agg(F.max_by(F.struct(F.col(vid).alias("id"), st.alias("s")), F.col(vid))
                                  .alias("B"))
    o = opens.groupBy(key).agg(F.max_by(st, F.col(vid)).alias("O"))
    s = a.join(bb, [key, b], "left").join(o, key, "left")
    w = Window.partitionBy(key).orderBy(b)
    prev_a, prev_b = F.lag("A").over(w), F.lag("B").over(w)
    first = F.row_number().over(w) == 1
    has_b = F.col("B").isNotNull()
    s = s.select("*", first.alias("_first"), prev_a.alias("_pa"), prev_b.alias("_pb"))
    eq_aa = F.coalesce(F.col("_pa.s").eqNullSafe(F.col("A.s")), F.lit(False))
    eq_ba = F.coalesce(F.col("_pb").isNotNull() & F.col("_pb.s").eqNullSafe(F.col("A.s")), F.lit(False))
    x_first = has_b & F.col("O").isNotNull() & F.col("O").eqNullSafe(F.col("A.s"))
    f0 = F.when(F.col("_first"), x_first).otherwise(has_b & eq_aa)
    f1 = F.when(F.col("_first"), x_first).otherwise(has_b & eq_ba)
    s = s.withColumns({"_const": F.col("_first") | (f0 == f1), "_neg": ~F.col("_first") & f0 & ~f1,
                       "_cval": f0})
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_negs", F.sum(F.col("_neg").cast("int")).over(run))
    s = s.withColumn("_last", F.max(F.when(F.col("_const"), F.struct(
        F.col(b).alias("at"), F.col("_cval").alias("v"), F.col("_negs").alias("n")))).over(run))
    x = F.col("_last.v") != (((F.col("_negs") - F.col("_last.n")) % 2) == 1)
    s = s.withColumn("_x", x)
    chosen = F.when(F.col("_x"), F.col("B.s")).otherwise(F.col("A.s"))
    s = s.withColumn("_sigma", chosen)
    before = F.when(F.col("_first"), F.col("O")).otherwise(F.lag("_sigma").over(w))
    return s.select(key, b, before.alias("_before"))


def _legacy_new_rows(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Open versions and the captures that differ from the open state their batch meets, for brands of usual length.

    The rule is that of :func:`_legacy_open_states`, with windows over the rows
    themselves. The open version counts as a batch before all others. As
    everything is partitioned by brand, a single shuffle is enough.
    """
    key, vid = spec.natural_key, spec.version_id
    rows = rows.withColumns({"_s": F.struct(*spec.tracked), "_when": F.when(F.col("_n"), F.col(spec.batch).cast("long")).otherwise(F.lit(-1 << 40))})
    ordered = Window.partitionBy(key).orderBy("_when", vid)
    batch = Window.partitionBy(key, "_when").orderBy(vid).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_batch = Window.partitionBy(key).orderBy("_when")
    before, upto = by_batch.rangeBetween(Window.unboundedPreceding, -1), by_batch.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    s = rows.withColumn("_copy", F.lag(vid).over(ordered).eqNullSafe(F.col(vid))).where(~F.col("_copy"))
    s = s.withColumns({"_A": F.last("_s").over(batch), "_top": F.last(vid).over(batch) == F.col(vid)})
    s = s.withColumn("_B", F.last(F.when(~F.col("_s").eqNullSafe(F.col("_A")), F.col("_s")), ignorenulls=True).over(batch))
    s = s.withColumn("_p", F.last(F.struct("_A", "_B")).over(before))
    has_b = F.col("_B").isNotNull()
    s = s.withColumns({"_f0": has_b & F.col("_p._A").eqNullSafe(F.col("_A")),
                       "_f1": has_b & F.col("_p._B").isNotNull() & F.col("_p._B").eqNullSafe(F.col("_A"))})
    s = s.withColumn("_negs", F.sum((F.col("_top") & F.col("_f0") & ~F.col("_f1")).cast("int")).over(upto))
    s = s.withColumn("_last", F.max(F.when(F.col("_f0") == F.col("_f1"), F.struct(
        F.col("_when").alias("at"), F.col("_f0").alias("v"), F.col("_negs").alias("n")))).over(upto))
    x = F.col("_last.v") != (((F.col("_negs") - F.col("_last.n")) % 2) == 1)
    s = s.withColumn("_open", F.when(x, F.col("_B")).otherwise(F.col("_A")))
    s = s.withColumn("_before", F.last("_open").over(before))
    return s.where(~F.col("_n") | F.col("_before").isNull() | ~F.col("_s").eqNullSafe(F.col("_before"))).select(*spec.history_columns, "_n")


def _legacy_chain(cand: DataFrame, spec: DimensionSpec, cuts: DataFrame | bool) -> DataFrame:
    """Open versions and new rows (``_n``) of each brand, chained as the legacy load leaves them after all batches."""
    key, vid, upd, sk, b = spec.natural_key, spec.version_id, spec.updated, spec.surrogate_key, spec.batch
    cand = with_segments(cand, key, vid, cuts)
    seq = scan_key_sequence(cand, key, vid, prev=["_n", b, sk], nxt=[upd], cuts=cuts)
    has_prev = F.col(f"prev_{vid}").isNotNull()
    same_batch_new = has_prev & F.col("prev__n") & F.col("_n") & (F.col(f"prev_{b}") == F.col(b))
    reset = (F.when(~F.col("_n"), F.col(sk))
             .when(~has_prev, F.col(vid))
             .when(same_batch_new, F.col(f"prev_{vid}")))
    seq = seq.withColumn("_v", F.when(reset.isNotNull(), F.struct(F.col(vid).alias("o"), reset.alias("v"))))
    seq2 = scan_key_sequence(seq, key, vid, max_before=["_v"], cuts=cuts)
    last = F.greatest(F.col("max_before__v"), F.col("_v"))
    cols = {
        sk: last["v"],
        spec.valid_from: F.when(~has_prev & F.col("_n"), F.col(spec.created)).otherwise(F.col(spec.valid_from)),
        spec.valid_to: F.when(F.col(f"next_{vid}").isNull(), spec.open_end_lit())
        .otherwise(F.col(f"next_{upd}") - spec.tick()),
    }
    return seq2.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in spec.history_columns])


def scd2_catch_up_sql_mode_scan(history: DataFrame, raw: DataFrame, batch_ids: Iterable[int],
                                spec: DimensionSpec = BRAND, fallback=None) -> DataFrame:
    """The legacy batch-by-batch catch-up computed without a loop over batches.

    Brands with at most one open version whose capture ids rise with their
    batches go through :func:`_legacy_new_rows` and one chain per brand; those
    long enough to be cut into segments take :func:`_legacy_open_states`, which counts per batch.
    Other brands (none in well-formed data) are handed to the exact
    per-batch loop, restricted to their rows.
    """
    key, vid, b = spec.natural_key, spec.version_id, spec.batch
    ids = sorted({int(x) for x in batch_ids})
    opens = open_versions(history, spec).select(*spec.history_columns)
    closed = closed_versions(history, spec).select(*spec.history_columns)
    if not ids:
        return closed.unionByName(opens)
    rows = batch_rows(raw, ids, spec)

    # Brands the scan cannot take: several open versions, or capture ids
    # that do not rise with batches (also above the open version's id).
    per_batch = (rows.groupBy(F.col(spec.raw_key).alias(key), F.col(spec.raw_batch).alias(b))
                 .agg(F.min(spec.raw_version).alias("_lo"), F.max(spec.raw_version).alias("_hi")))
    oinfo = opens.groupBy(key).agg(F.count(F.lit(1)).alias("_n_open"), F.max(vid).alias("_open_id"))
    wb = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    chk = (per_batch.join(oinfo, key, "left")
           .withColumn("_top", F.greatest(F.max("_hi").over(wb), F.col("_open_id"))))
    odd = (chk.where((F.coalesce(F.col("_n_open"), F.lit(0)) > 1) | (F.col("_lo") <= F.col("_top")))
           .select(key).distinct())
    odd_open = oinfo.where(F.col("_n_open") > 1).select(key)
    odd = stored(odd.unionByName(odd_open).distinct(), "irregular-brands")
    some_odd = not odd.isEmpty()
    raw_odd = odd.withColumnRenamed(key, spec.raw_key)
    fast_rows = rows.join(raw_odd, spec.raw_key, "left_anti").select(*spec.raw_columns) if some_odd else rows
    fast_opens = opens.join(odd, key, "left_anti").select(*spec.history_columns) if some_odd else opens

    cuts = found_cuts(fast_rows, spec.raw_key, spec.raw_version)
    out = closed
    if cuts is not False:
        long_opens = stored(of_long_keys(fast_opens, key, cuts), "long-open")
        caps = stored(conform(of_long_keys(fast_rows, spec.raw_key, cuts).dropDuplicates([spec.raw_version]), spec), "long-captures")
        before = _legacy_open_states(caps, long_opens, spec)
        st = F.struct(*[F.col(c) for c in spec.tracked])
        new = (caps.join(before, [key, b], "left").where(F.col("_before").isNull() | ~st.eqNullSafe(F.col("_before")))
               .drop("_before"))
        cand = stored(long_opens.withColumn("_n", F.lit(False)).unionByName(new.withColumn("_n", F.lit(True))), "long-new")
        out = out.unionByName(_legacy_chain(cand, spec, cuts))
        fast_rows, fast_opens = of_long_keys(fast_rows, spec.raw_key, cuts, False), of_long_keys(fast_opens, key, cuts, False)
    every = fast_opens.withColumn("_n", F.lit(False)).unionByName(conform(fast_rows, spec).withColumn("_n", F.lit(True)))
    out = out.unionByName(_legacy_chain(_legacy_new_rows(every, spec), spec, False))

    if some_odd:
        loop = fallback or scd2_catch_up_sql_mode
        odd_hist = opens.join(odd, key, "left_semi")
        odd_raw = raw.join(raw_odd, spec.raw_key, "left_semi")
        out = out.unionByName(loop(odd_hist, odd_raw, ids, spec))
    return out
