"""Reports over the raw change feed, and the as-of surrogate key lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.columns import micros_between, normalize_name, same_state, ts_literal
from dimflow.operators.analysis import top_k
from dimflow.operators.batches import finished_runs, late_finished_batches
from dimflow.operators.sequence import scan_key_sequence
from dimflow.spec import BRAND, DimensionSpec


def raw_state_columns(spec: DimensionSpec = BRAND) -> dict:
    """The tracked state of a raw row, in history names, name normalized."""
    src = {h: c for c, h in spec.raw_to_history.items()}
    out = {}
    for c in spec.tracked:
        col = F.col(src.get(c, c))
        out[c] = normalize_name(col) if c == spec.name_column else col
    return out


def batch_change_summary(raw: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Per batch: rows, distinct captures, brands, and captures repeating the
    brand's previous state (by next smaller capture id, across batches)."""
    v, k = spec.raw_version, spec.raw_key
    state = raw_state_columns(spec)
    s = raw.select(v, k, spec.raw_batch, *[e.alias(c) for c, e in state.items()])
    seq = scan_key_sequence(s, k, v, prev=list(state))
    copy = F.coalesce(F.col(f"prev_{v}") == F.col(v), F.lit(False))
    repeat = ~copy & F.col(f"prev_{v}").isNotNull() & same_state("prev_", "", list(state))
    return seq.groupBy(spec.raw_batch).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum((~copy).cast("long")).alias("distinct_rows"),
        F.count_distinct(k).alias("brands"),
        F.sum(repeat.cast("long")).alias("repeat_rows"),
    )


def top_captured_brands(raw: DataFrame, k: int = 10, spec: DimensionSpec = BRAND) -> DataFrame:
    """The natural keys with the most raw rows, and their share of all rows."""
    counts = raw.groupBy(spec.raw_key).agg(F.count(F.lit(1)).alias("rows"))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    top = top_k(counts, spec.raw_key, "rows", k)
    return (top.crossJoin(F.broadcast(total))
            .select("rank", spec.raw_key, "rows", (F.col("rows") / F.col("_total")).alias("share")))


def duplicate_captures(raw: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Capture ids delivered on more than one row."""
    return (raw.groupBy(spec.raw_version)
            .agg(F.count(F.lit(1)).alias("copies"), F.max(spec.raw_batch).alias(spec.raw_batch))
            .where(F.col("copies") > 1))


def name_spelling_variants(raw: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """(key, normalized name) pairs captured in more than one exact spelling."""
    n = raw.where(F.col(spec.raw_name).isNotNull()).select(
        spec.raw_key, F.col(spec.raw_name).alias("_name"),
        normalize_name(spec.raw_name).alias("normalized_name"))
    return (n.groupBy(spec.raw_key, "normalized_name")
            .agg(F.count_distinct("_name").alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("spellings") > 1))


def distinct_brands_per_batch_approx(raw: DataFrame, rsd: float = 0.01,
                                     spec: DimensionSpec = BRAND) -> DataFrame:
    """Approximate distinct keys per batch (HyperLogLog++, mergeable partials)."""
    return raw.groupBy(spec.raw_batch).agg(
        F.approx_count_distinct(spec.raw_key, rsd).cast("double").alias("brands"))


def unloadable_raw_batches(raw: DataFrame, audit: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Raw batches whose extract never finished, or finished too late to load."""
    per_batch = raw.groupBy(spec.raw_batch).agg(F.count(F.lit(1)).alias("rows"))
    done = (finished_runs(audit, spec.extract_job)
            .select(F.col("id_batch").alias(spec.raw_batch)).distinct()
            .withColumn("_done", F.lit(True)))
    late = (late_finished_batches(audit, spec.extract_job, spec.history_job)
            .select(spec.raw_batch).withColumn("_late", F.lit(True)))
    j = per_batch.join(F.broadcast(done), spec.raw_batch, "left").join(
        F.broadcast(late), spec.raw_batch, "left")
    reason = (F.when(F.col("_done").isNull(), F.lit("unfinished"))
              .when(F.col("_late"), F.lit("late")))
    return (j.select(spec.raw_batch, reason.alias("reason"), "rows")
            .where(F.col("reason").isNotNull()))


DAY_MICROS = 86_400_000_000


def _as_of_sweep(facts: DataFrame, vers: DataFrame, fact_cols: list, sk: str) -> DataFrame:
    """Facts (with ``_k``, ``_t``) against non-overlapping versions: each fact
    takes the latest version starting at or before it, if it also ends at or
    after it. One skew-safe window over facts and versions of a brand."""
    epoch = ts_literal("1970-01-01 00:00:00")
    vstruct = F.struct(F.col("_from").alias("from_time"), F.col("_vid").alias("vid"),
                       F.col("_to").alias("to_time"), F.col("_sk").alias("sk"))
    v = vers.select("_k", F.col("_from").alias("_t"), vstruct.alias("_v"), F.lit(0).alias("_kind"),
                    *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols])
    f = facts.select("_k", "_t", F.lit(None).cast(v.schema["_v"].dataType).alias("_v"),
                     F.lit(1).alias("_kind"), *fact_cols)
    u = v.unionByName(f).withColumn("_ord", micros_between(epoch, F.col("_t")) * 2 + F.col("_kind"))
    s = scan_key_sequence(u, "_k", "_ord", max_before=["_v"])
    c = F.col("max_before__v")
    hit = F.when(c.isNotNull() & (F.col("_t") <= c["to_time"]), c["sk"])
    return s.where(F.col("_kind") == 1).select(*fact_cols, hit.alias(sk))


def _as_of_by_day(facts: DataFrame, vers: DataFrame, fact_cols: list, sk: str) -> DataFrame:
    """Facts against versions that may overlap: an equi-join on (brand, day)
    with each version spread over the days it covers, clipped to the brand's
    last fact day, then the containing version with the largest id."""
    epoch = ts_literal("1970-01-01 00:00:00")
    day = lambda c: F.floor(micros_between(epoch, F.col(c)) / F.lit(DAY_MICROS)).cast("long")
    dup = facts.groupBy("_k", "_t", *fact_cols).agg(F.count(F.lit(1)).alias("_n"))
    last = dup.groupBy("_k").agg(F.max(day("_t")).alias("_last_day"))
    spread = (vers.join(last, "_k")
              .withColumn("_d0", day("_from"))
              .withColumn("_d1", F.least(day("_to"), F.col("_last_day")))
              .where(F.col("_d0") <= F.col("_d1"))
              .withColumn("_day", F.explode(F.sequence(F.col("_d0"), F.col("_d1")))))
    f = dup.withColumn("_day", day("_t"))
    j = f.join(spread.select("_k", "_day", "_from", "_to", "_vid", "_sk"), ["_k", "_day"], "left")
    inside = (F.col("_from") <= F.col("_t")) & (F.col("_t") <= F.col("_to"))
    best = j.groupBy("_k", "_t", "_n", *fact_cols).agg(
        F.max_by(F.when(inside, F.col("_sk")), F.when(inside, F.col("_vid"))).alias(sk))
    return (best.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
            .select(*fact_cols, sk))


def surrogate_key_lookup_as_of(facts: DataFrame, history: DataFrame, key: str, at: str,
                               spec: DimensionSpec = BRAND) -> DataFrame:
    """The surrogate key of the version valid at each fact's time (both ends
    inclusive; the largest version id when several are valid; NULL if none).

    Brands whose versions never overlap (the normal case) are answered by an
    as-of sweep: one skew-safe window, no range join. Brands with overlapping
    versions are answered by a join on (brand, day), so a fact only meets
    the versions covering its day.
    """
    nk, vid, sk = spec.natural_key, spec.version_id, spec.surrogate_key
    f, t = spec.valid_from, spec.valid_to
    fact_cols = facts.columns
    vers = (history.where(F.col(f).isNotNull() & F.col(t).isNotNull() & (F.col(t) >= F.col(f)))
            .select(F.col(nk).alias("_k"), F.col(vid).alias("_vid"), F.col(sk).alias("_sk"),
                    F.col(f).alias("_from"), F.col(t).alias("_to")))
    epoch = ts_literal("1970-01-01 00:00:00")
    starts = scan_key_sequence(vers.withColumn("_vord", micros_between(epoch, F.col("_from"))),
                               "_k", "_vord", max_before=["_to"])
    # A version overlaps an earlier-starting one (ties included) exactly when
    # it starts at or before the latest end seen so far.
    overlapping = (starts.where(F.col("max_before__to") >= F.col("_from"))
                   .select("_k").distinct())
    fk = facts.select(F.col(key).alias("_k"), F.col(at).alias("_t"), *fact_cols)
    clean = _as_of_sweep(fk.join(overlapping, "_k", "left_anti"),
                         vers.join(overlapping, "_k", "left_anti"), fact_cols, sk)
    dirty = _as_of_by_day(fk.join(overlapping, "_k", "left_semi"),
                          vers.join(overlapping, "_k", "left_semi"), fact_cols, sk)
    return clean.unionByName(dirty)


def lookup_raw_surrogate_keys(raw: DataFrame, history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Raw captures as stand-in facts: the surrogate key valid at ``updated_at``."""
    facts = (raw.where(F.col(spec.updated).isNotNull())
             .dropDuplicates([spec.raw_version])
             .select(spec.raw_version, spec.raw_key, spec.updated))
    return surrogate_key_lookup_as_of(facts, history, spec.raw_key, spec.updated, spec)
