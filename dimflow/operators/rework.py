"""Changes to finished chains: late captures put at their place, and damaged histories chained anew.

The incremental load only adds behind a brand's open version. These operators
look at whole chains instead (also to take versions out of them), but only at those of the brands concerned. Their
windows are skew-safe (see :mod:`dimflow.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.columns import micros_between, same_state, ts_literal
from dimflow.operators.history import captures_of, conform
from dimflow.operators.sequence import found_cuts, scan_key_sequence
from dimflow.operators.tables import delete_matching
from dimflow.spec import BRAND, DimensionSpec


def late_captures(history: DataFrame, raw: DataFrame, batches: list[int], spec: DimensionSpec = BRAND) -> DataFrame:
    """Distinct captures of ``batches`` whose version id the history lacks, as candidate versions."""
    late = conform(captures_of(raw, batches, spec), spec)
    # The history is only searched for the few late ids; it is not shuffled as a whole where these are small.
    known = history.select(spec.version_id).join(late.select(spec.version_id), spec.version_id, "left_semi")
    return delete_matching(late, known, [spec.version_id])


def backfill_rows(history: DataFrame, late: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """What changes when :func:`late_captures` take their places among the versions of their brands.

    A late capture is bad without an ``updated_at``, or if it is not later than
    all rows before it and earlier than all versions after it, in the order of
    version ids. A good one that repeats the state before it is dropped. Brands
    that keep a late capture get their validity anew; versions are never dropped.

    Returns new and changed versions (``_old`` marks those that replace one of
    the history) and the bad captures with their ``reason``.
    """
    key, vid, upd, sk = spec.natural_key, spec.version_id, spec.updated, spec.surrogate_key
    keys = late.select(F.col(key).alias("_k")).distinct()
    chains = history.join(keys, F.col(key) == F.col("_k"), "left_semi").select(*spec.history_columns)
    moment = micros_between(ts_literal("1970-01-01 00:00:00"), upd)
    rows = chains.withColumn("_old", F.lit(True)).unionByName(late.select(*spec.history_columns).withColumn("_old", F.lit(False)))
    rows = rows.withColumns({
        "_back": -F.col(vid),
        "_ends": F.when(F.col("_old"), -moment),  # negative, so that the largest is the earliest
        "_key": F.when(F.col("_old"), F.struct(-F.col(vid), F.col(sk).alias("sk"))),
    })
    cuts = found_cuts(rows, key, vid)
    seq = scan_key_sequence(rows, key, vid, max_before=[upd], max_all=["_key"], cuts=cuts)
    seq = scan_key_sequence(seq, key, "_back", max_before=["_ends"], cuts=cuts if cuts is False else None)
    reason = (F.when(F.col(upd).isNull(), "null_updated_at").when(F.col(upd) <= F.col(f"max_before_{upd}"), "not_later")
              .when(moment >= -F.col("max_before__ends"), "not_earlier"))
    judged = seq.select(*spec.history_columns, "_old", F.col("max_all__key")["sk"].alias("_sk"),
                        F.when(~F.col("_old"), reason).alias("reason"))

    good = scan_key_sequence(judged.where("reason is null"), key, vid, prev=list(spec.tracked), cuts=cuts)
    kept = good.where(F.col("_old") | F.col(f"prev_{vid}").isNull() | ~same_state("prev_", "", spec.tracked))
    kept = kept.select(*judged.columns).withColumns({"_new": ~F.col("_old"), "_id": F.col(vid)})
    seq = scan_key_sequence(kept, key, vid, prev=["_old"], nxt=[upd], first=["_id"], max_all=["_new"], cuts=cuts)
    chained = _validity(seq, spec)
    chained[sk] = F.when(F.col("_old"), F.col(sk)).otherwise(F.coalesce("_sk", "first__id"))
    changed = ~F.col("_old") | ~F.col(spec.valid_from).eqNullSafe(chained[spec.valid_from]) | ~F.col(spec.valid_to).eqNullSafe(
        chained[spec.valid_to])
    good = seq.where(F.col("max_all__new") & changed).select(
        *[chained.get(c, F.col(c)).alias(c) for c in spec.history_columns], "_old", "reason")
    return good.unionByName(judged.where("reason is not null").select(*good.columns))


def _end(spec: DimensionSpec) -> Column:
    """End of a version just before the next one of its chain."""
    return F.when(F.col(f"next_{spec.version_id}").isNull(), spec.open_end_lit()).otherwise(F.col(f"next_{spec.updated}") - spec.tick())


def _validity(seq: DataFrame, spec: DimensionSpec) -> dict[str, Column]:
    """Start and end of each row of a chain, from its own times and those of the next row."""
    vid, upd = spec.version_id, spec.updated
    return {
        spec.valid_from: F.when(F.col(f"prev_{vid}").isNull(), F.col(spec.created)).otherwise(F.col(upd)),
        spec.valid_to: _end(spec),
    }


def rechained_history(versions: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Every brand's versions as one valid chain, whatever keys and validity they had; bad ones keep a ``reason``.

    In the order of version ids, a version is bad without an ``updated_at`` or
    if that is not later than all before it; versions that repeat the state
    before them are dropped. The rest gets one surrogate key and gapless validity.
    """
    key, vid, upd, sk = spec.natural_key, spec.version_id, spec.updated, spec.surrogate_key
    cuts = found_cuts(versions, key, vid)
    reason = F.when(F.col(upd).isNull(), "null_updated_at").when(F.col(upd) <= F.col(f"max_before_{upd}"), "not_later")
    judged = (scan_key_sequence(versions.select(*spec.history_columns), key, vid, max_before=[upd], cuts=cuts)
              .select(*spec.history_columns, reason.alias("reason")))
    good = scan_key_sequence(judged.where("reason is null"), key, vid, prev=list(spec.tracked), cuts=cuts)
    good = good.where(F.col(f"prev_{vid}").isNull() | ~same_state("prev_", "", spec.tracked)).select(*judged.columns)
    seq = scan_key_sequence(good.withColumn("_id", F.col(vid)), key, vid, prev=[upd], nxt=[upd], first=["_id"], cuts=cuts)
    chained = _validity(seq, spec) | {sk: F.col("first__id")}
    good = seq.select(*[chained.get(c, F.col(c)).alias(c) for c in spec.history_columns], "reason")
    return good.unionByName(judged.where("reason is not null"))


def rolled_back_history(history: DataFrame, last: int, spec: DimensionSpec = BRAND) -> DataFrame:
    """The history without the versions of batches above ``last``.

    A version that a removed one had ended (their times meet, or both are NULL)
    is ended by the brand's next remaining version instead, or open again if
    there is none. Other validity and all keys stay. Brands without removed
    versions pass unchanged, outside the windows.
    """
    key, vid, upd, end = spec.natural_key, spec.version_id, spec.updated, spec.valid_to
    removed = F.col(spec.batch) > last
    keys = history.where(removed).select(F.col(key).alias("_k")).distinct()
    others = history.join(keys, F.col(key) == F.col("_k"), "left_anti").select(*spec.history_columns)
    chains = history.join(keys, F.col(key) == F.col("_k"), "left_semi").select(*spec.history_columns)
    cuts = found_cuts(chains, key, vid)
    seq = scan_key_sequence(chains, key, vid, nxt=[upd, spec.batch], cuts=cuts)
    ended = (F.col(f"next_{spec.batch}") > last) & F.col(end).eqNullSafe(F.col(f"next_{upd}") - spec.tick())
    kept = seq.where(~removed).select(*spec.history_columns, F.coalesce(ended, F.lit(False)).alias("_ended"))
    seq = scan_key_sequence(kept, key, vid, nxt=[upd], cuts=cuts)
    to_time = F.when(~F.col("_ended"), F.col(end)).otherwise(_end(spec))
    return others.unionByName(seq.select(*[to_time.alias(c) if c == end else F.col(c) for c in spec.history_columns]))


def rolled_back_current(current: DataFrame, history: DataFrame, last: int, spec: DimensionSpec = BRAND) -> DataFrame:
    """The current table without rows of batches above ``last``; their brands get the open version of the
    rolled-back ``history``, if they have one."""
    removed = current.where(F.col(spec.batch) > last).select(spec.natural_key).distinct()
    opened = history.where(spec.is_open()).join(removed, spec.natural_key, "left_semi").select(*spec.current_columns)
    return current.where(F.col(spec.batch) <= last).select(*spec.current_columns).unionByName(
        opened.join(current.where(F.col(spec.batch) <= last).select(spec.surrogate_key), spec.surrogate_key, "left_anti")
        .select(*spec.current_columns))


def _first_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each brand's first version id, which is its surrogate key after a repair."""
    return history.groupBy(F.col(spec.natural_key).alias("_k")).agg(F.min(spec.version_id).alias("_first"))


def merged_current(current: DataFrame, history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """One current row per brand: the newest by batch, time and key, under the brand's first version id.

    Brands that the history lacks keep their key.
    """
    newest = F.max_by(F.struct(*spec.current_columns), F.struct(spec.batch, spec.updated, spec.surrogate_key))
    rows = current.groupBy(F.col(spec.natural_key).alias("_key")).agg(newest.alias("row")).select("row.*")
    rows = rows.join(_first_versions(history, spec), F.col(spec.natural_key) == F.col("_k"), "left")
    return rows.select(*[F.coalesce("_first", c).alias(c) if c == spec.surrogate_key else F.col(c) for c in spec.current_columns])


def replaced_keys(current: DataFrame, history: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """``(old key, natural key, new key)`` of every surrogate key that the merge replaces, to re-key facts with."""
    sk, key = spec.surrogate_key, spec.natural_key
    used = history.select(sk, key).unionByName(current.select(sk, key)).distinct()
    return (used.join(_first_versions(history, spec), F.col(key) == F.col("_k")).where(~F.col(sk).eqNullSafe(F.col("_first")))
            .select(F.col(sk).alias(f"old_{sk}"), key, F.col("_first").alias(f"new_{sk}")))


def compared_histories(old: DataFrame, new: DataFrame, spec: DimensionSpec = BRAND) -> DataFrame:
    """Brands whose versions differ between two histories, with the number of versions for each difference.

    Versions are matched by brand and version id. One held in several rows
    differs if the sets of its keys, or of its validities, differ.
    """
    key, vid = spec.natural_key, spec.version_id
    columns = [key, vid, spec.surrogate_key, spec.valid_from, spec.valid_to]
    rows = old.select(*columns, F.lit(False).alias("_new")).unionByName(new.select(*columns, F.lit(True).alias("_new")))
    # Shuffled before they are collected: sets in shuffle files take several times the space of the plain columns.
    rows = rows.repartition(key, vid)
    keys, validity = F.struct(spec.surrogate_key), F.struct(spec.valid_from, spec.valid_to)

    def held(new_side: bool, value: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("_new") == new_side, value)))

    versions = rows.groupBy(key, vid).agg(
        F.bool_or(~F.col("_new")).alias("in_old"), F.bool_or("_new").alias("in_new"),
        (held(False, keys) != held(True, keys)).alias("keys_differ"), (held(False, validity) != held(True, validity)).alias("validity_differs"))
    both = F.col("in_old") & F.col("in_new")
    counts = {"only_old": ~F.col("in_new"), "only_new": ~F.col("in_old"), "other_key": both & F.col("keys_differ"),
              "other_validity": both & F.col("validity_differs")}
    # Most versions are equal; they are left out before the versions of a brand meet.
    found = versions.select(key, *[c.alias(name) for name, c in counts.items()]).where(" or ".join(counts))
    return found.groupBy(key).agg(*[F.count_if(name).alias(name) for name in counts])
