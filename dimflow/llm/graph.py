"""Distributed helpers for similarity graphs: components, tiles and grouped batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.plans.runtime import stored, stored_and_counted


def splittable_key(key: Column | str) -> Column:
    """The key in a form that a join must shuffle anew.

    A table aggregated by a key is already partitioned by it, and adaptive
    execution then cannot split the other side's hot partitions. Joining on
    this form on both sides keeps that possible.
    """
    return F.concat(F.lit("k"), F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component is its smallest node.

    Randomised contraction: each round, every node moves to the neighbour (or
    itself) that comes first in a fresh random order, which removes a constant share of the nodes whatever the graph's shape. Hubs are
    aggregated before the shuffle and joined so that hot partitions can be
    split. Loops and repeated edges are allowed. A round writes two tables, and
    the writing jobs count the rows, so few jobs run.
    """
    all_edges = stored(edges.select("src", "dst").distinct(), "edges")
    rounds: list[DataFrame] = []
    current, left = all_edges.where("src <> dst"), 1
    while left:
        def order(node: str) -> Column:
            return F.xxhash64(node, F.lit(len(rounds))) if rounds else F.lit(0)

        ends = F.explode(F.array(F.struct(F.col("src"), F.col("dst").alias("n")), F.struct(F.col("dst").alias("src"), F.col("src").alias("n"))))
        near = current.select(ends.alias("e")).select("e.src", F.struct(order("e.n").alias("o"), F.col("e.n").alias("n")).alias("c"))
        own = F.struct(order("src").alias("o"), F.col("src").alias("n"))
        moves, moved = stored_and_counted(near.groupBy("src").agg(F.min("c").alias("c")).select("src", F.least("c", own)["n"].alias("to")), "moves")
        if not moved:
            break
        rounds.append(moves)
        a = moves.select(F.col("src"), F.col("to").alias("a"))
        b = moves.select(F.col("src").alias("dst"), F.col("to").alias("b"))
        current, left = stored_and_counted(
            current.join(a, "src").join(b, "dst").where("a <> b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
    nodes = all_edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    root = nodes.select("node", F.col("node").alias("at"))
    for moves in rounds:
        root = (root.join(moves.withColumnRenamed("src", "at"), "at", "left")
                .select("node", F.coalesce("to", "at").alias("at")))
    if len(rounds) <= 1:  # the first round moves every node to its smallest neighbour
        return root.select("node", F.col("at").alias("component"))
    root = stored(root, "roots")
    name = F.hex("at") if dict(root.dtypes)["at"] == "binary" else F.col("at")
    least = root.groupBy("at").agg(F.min("node").alias("component"))
    return (root.withColumn("k", splittable_key(name))
            .join(least.select(splittable_key(name).alias("k"), "component"), "k")
            .select("node", "component"))


def spread_over_tiles(rows: DataFrame, row_hash: Column, n_tiles: Column) -> DataFrame:
    """Send each row to every pair of tiles that holds its own, as columns ``lo``, ``hi`` and ``tile``.

    All pairs of rows of one group meet in exactly one place each, and no place
    holds more than about two tiles of rows, however large the group is.
    """
    placed = rows.withColumn("_n", n_tiles).withColumn("tile", F.pmod(row_hash, F.col("_n")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_n").cast("int") - 1))
    return (placed.select("*", other.alias("_other"))
            .withColumns({"lo": F.least("tile", "_other"), "hi": F.greatest("tile", "_other")})
            .drop("_n", "_other"))


def grouped_batches(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal ``key`` (a non-null integer column) in batches sorted by it."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            if held and keys[i] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = keys[i]
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held)


def union_pairs(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable index of each of ``n`` items linked by the pairs ``(a, b)``."""
    root = np.arange(n) if root is None else root.copy()
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
    return root
