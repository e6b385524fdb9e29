"""Mixing of sources to target weights by fair scheduling, on built-in functions.

Rows of each source are put in a random but fixed order and cut into blocks.
A source that deserves ``share`` of every ``total`` blocks gives its j-th block
a release time and a deadline, ``j * total / share`` and ``(j + 1) * total /
share``; at every place the released block with the earliest deadline comes
next. So after any number of blocks every source is less than one block away
from its target. When a source runs out, the others share its places in
proportion, and every row appears exactly once.

Shares are whole numbers; those made from sizes are rounded, by an eighth for the smallest source
and far less for large ones, unless thousands of sources would make a round too long.
So the schedule repeats every ``total`` blocks, and
only the few different rounds (a source running out begins a new one) need
scheduling; all blocks take their places from these by arithmetic.

Defined cases: rows without a source form a source of their own; a source
without a share gets share 1; repeated rows each have a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
SLICE_ROWS = 2_000  # rows ordered together; keeps a large source spread over tasks
BROADCAST_SOURCES = 2_000  # per-source plans are broadcast up to so many sources
# Blocks per round when shares come from sizes: enough for the smallest source to have a few, within these bounds.
SMALLEST_SHARE = 4
ROUND_BLOCKS = (100, 4_000)


def source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def tempered_shares(docs: DataFrame, source: str = "source", power: float = 0.7) -> DataFrame:
    """``(source_key, share)``: targets that favour small sources, sizes raised to ``power``."""
    sizes = docs.groupBy(source_key(source).alias("source_key")).agg(F.count(F.lit(1)).alias("n"))
    weight = F.pow("n", F.lit(power))
    total, least = (sizes.agg(x).scalar() for x in (F.sum(weight), F.min(weight)))
    blocks = F.greatest(F.lit(ROUND_BLOCKS[0]), F.least(F.lit(ROUND_BLOCKS[1]), SMALLEST_SHARE * total / least))
    return sizes.select("source_key", F.greatest(F.lit(1), F.round(blocks * weight / total)).cast("int").alias("share"))


def _schedule(counts: Column, places: Column) -> Column:
    """Source index of each of ``places`` places, when source ``i`` has ``counts[i]`` blocks to give."""
    def step(state: Column, place: Column) -> Column:
        # The released block with the earliest deadline; times are in places.
        ready = F.zip_with(counts, F.transform(state["given"], lambda g, i: F.struct(g.alias("g"), i.alias("i"))), lambda c, s: F.when(
            (s["g"] < c) & (F.floor(s["g"] * places / c) <= place),
            F.struct(F.ceil((s["g"] + 1) * places / c).alias("deadline"), s["i"].alias("i"))))
        chosen = F.array_min(ready)["i"]
        return F.struct(F.transform(state["given"], lambda g, i: F.when(i == chosen, g + 1).otherwise(g)).alias("given"),
                        F.array_append(state["order"], chosen).alias("order"))
    return F.aggregate(F.sequence(F.lit(0), places - 1),
                       F.struct(F.transform(counts, lambda c: F.lit(0)).alias("given"), F.array().cast("array<int>").alias("order")),
                       step, lambda s: s["order"])


def round_plans(sources: DataFrame) -> DataFrame:
    """Per source of ``(source_key, share, blocks)`` its ``share`` and its places in every different round.

    ``rounds`` holds ``(first, start, places, own)``: from round ``first`` on, a
    round has ``places`` places, round ``first`` begins at place ``start``, and
    the source's blocks take the places ``own`` within it.
    """
    every = sources.agg(F.sort_array(F.collect_list(F.struct("source_key", F.col("share").cast("long").alias("share"),
                                                            F.col("blocks").cast("long").alias("blocks")))).alias("s"))
    ends = F.flatten(F.transform("s", lambda x: F.array(F.floor(x["blocks"] / x["share"]), F.floor(x["blocks"] / x["share"]) + 1)))
    rounds = every.select("s", F.explode(F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), ends))).alias("first"))
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda x, y: x + y)
    rounds = rounds.withColumn("counts", F.transform("s", lambda x: F.greatest(
        F.lit(0), F.least(x["share"], x["blocks"] - F.col("first") * x["share"])).cast("int")))
    rounds = rounds.withColumns({"places": total(F.transform("counts", lambda c: c.cast("long"))).cast("int"),
                                 "start": total(F.transform("s", lambda x: F.least(x["blocks"], F.col("first") * x["share"])))})
    rounds = rounds.where("places > 0").withColumn("order", _schedule(F.col("counts"), F.col("places")))
    given = rounds.select("first", "start", "places", "order", F.posexplode("s").alias("i", "source"))
    own = F.filter(F.transform("order", lambda o, p: F.when(o == F.col("i"), p)), lambda p: p.isNotNull())
    return (given.select("source.source_key", "source.share", F.struct("first", "start", "places", own.alias("own")).alias("r"))
            .groupBy("source_key", "share").agg(F.sort_array(F.collect_list("r")).alias("rounds")))


def mix_sources(docs: DataFrame, shares: DataFrame | None = None, doc_id: str = "doc_id", source: str = "source",
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``mix_block``, the place of the row's block in the mix, and ``mix_row``, its place in the block.

    ``shares`` is ``(source_key, share)`` as from :func:`tempered_shares`, the default.
    """
    own = docs.columns
    shares = tempered_shares(docs, source) if shares is None else shares
    slices = max(1, docs.count() // SLICE_ROWS)
    order = F.xxhash64(F.col(doc_id).cast("string"), F.lit("mix"))
    placed = docs.withColumns({"_key": source_key(source), "_order": order})
    # Slices split the range of the hash evenly and in order.
    placed = placed.withColumn("_slice", F.floor((F.shiftrightunsigned("_order", 33) * F.lit(slices)) / F.lit(2**31)))
    sizes = placed.groupBy("_key", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("_key").alias("_k"), F.col("_slice").alias("_s"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), "_n")
    blocks = (sizes.groupBy(F.col("_k").alias("source_key")).agg(F.ceil(F.sum("_n") / block_rows).alias("blocks"))
              .join(shares, "source_key", "left").withColumn("share", F.greatest(F.lit(1), F.coalesce("share", F.lit(1)))))
    plans = round_plans(blocks).withColumnsRenamed({"source_key": "_plan_key", "share": "_share", "rounds": "_rounds"})
    if blocks.count() <= BROADCAST_SOURCES:
        plans = F.broadcast(plans)
    within = Window.partitionBy("_key", "_slice").orderBy(F.shiftrightunsigned("_order", 33), "_order")
    ranked = (placed.withColumn("_rank", F.row_number().over(within) - 1)
              .join(sizes, (F.col("_key") == F.col("_k")) & (F.col("_slice") == F.col("_s")))
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .join(plans, F.col("_key") == F.col("_plan_key"))
              .withColumn("_block", F.floor(F.col("_rank") / block_rows))
              .withColumn("_round", F.floor(F.col("_block") / F.col("_share"))))
    # The last different round that begins no later than the block's round.
    ranked = ranked.withColumn("_r", F.element_at(F.filter("_rounds", lambda r: r["first"] <= F.col("_round")), -1))
    place = (F.col("_r.start") + (F.col("_round") - F.col("_r.first")) * F.col("_r.places")
             + F.get("_r.own", (F.col("_block") % F.col("_share")).cast("int")))
    return ranked.select(*[F.col(f"`{c}`") for c in own], place.alias("mix_block"), (F.col("_rank") % block_rows).cast("int").alias("mix_row"))


def in_mixed_order(docs: DataFrame, place: str | None = None, block_rows: int = BLOCK_ROWS, **options) -> DataFrame:
    """``docs`` in the order of the mix, so that files written from it hold the target weights.

    Files are not read back in the order they were written in; a column named
    ``place`` keeps it: numbers that are unique and rise, with gaps after short blocks.
    """
    mixed = mix_sources(docs, block_rows=block_rows, **options)
    kept = [(F.col("mix_block") * block_rows + F.col("mix_row")).cast("long").alias(place)] if place else []
    return (mixed.repartitionByRange("mix_block").sortWithinPartitions("mix_block", "mix_row")
            .select(*[F.col(f"`{c}`") for c in docs.columns], *kept))
