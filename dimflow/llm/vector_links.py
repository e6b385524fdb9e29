"""Near-duplicate vectors: int8 tile products with error bounds, exact cosines where needed.

All different vectors are compared in tiles. A vector is scaled to length one
and rounded to int8; how far the rounded vector lies from the true one is
measured, so the int8 product bounds the true cosine rigorously. Only pairs
whose bound reaches the threshold are computed again in double precision.
Equal vectors are one item with a count, so copies cost nothing extra.

The work of comparing everything with everything grows with the square of the
number of different vectors; each task holds two tiles, whatever the total.

Defined cases: a vector that is null, empty, zero, or holds a null or
non-finite component links with nothing and is its own component; vectors of
different lengths do not link; repeated rows count as different vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.graph import connected_components, grouped_batches, splittable_key, spread_over_tiles, union_pairs
from dimflow.plans.runtime import reliable_checkpoint

MIN_COSINE = 0.9
TILE = 2048  # different vectors per tile
_RECHECK = 1 << 18  # pairs computed again at once


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 rows, their scales, and the distance of each scaled row from its unit vector."""
    unit = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)
    unit /= np.abs(vectors).max(axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, error


def bounding_factors(codes: np.ndarray, scale: np.ndarray, error: np.ndarray, left: bool) -> np.ndarray:
    """Rows whose products with the other side's bound the true cosines from above.

    |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'| with |y| = 1 and |x'| <= 1 + |x - x'|,
    so the scaled codes are followed by columns that add ``a + b + a * b``.
    """
    one = np.ones(len(error))
    extra = (error, one, error) if left else (one, error, error)
    return np.column_stack([codes * scale[:, None], *extra]).astype(np.float32)


def possible_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose true cosine may reach ``cosine``, from their factors."""
    rounding = 1e-6 + left.shape[1] * np.finfo(np.float32).eps
    return np.divmod(np.flatnonzero(left @ right.T >= np.float32(cosine - rounding)), len(right))


def exact_cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row-wise cosines in double precision, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    y = y / np.abs(y).max(axis=1, keepdims=True)
    return np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))


def _tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in grouped_batches(batches, "place"):
        ids = group.column("vector_id").to_numpy()
        copies = group.column("copies").to_numpy()
        tile = group.column("tile").to_numpy()
        flat = group.column("vector").combine_chunks()
        vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        lo, hi = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        same = tile.min() == tile.max()
        if same and not group.column("own")[0].as_py():
            continue  # a pair of tiles of which one is empty
        codes = quantised(vectors)
        left, right = bounding_factors(*codes, True)[lo], bounding_factors(*codes, False)[hi]
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for begin in range(0, len(lo), 512):
            a, b = possible_pairs(left[begin:begin + 512], right, MIN_COSINE)
            a, b = lo[begin + a], hi[b]
            if same:
                a, b = a[a < b], b[a < b]
            for i in range(0, len(a), _RECHECK):
                x, y = a[i:i + _RECHECK], b[i:i + _RECHECK]
                hit = exact_cosines(vectors[x], vectors[y]) >= MIN_COSINE
                x, y = x[hit], y[hit]
                links += np.bincount(x, copies[y], len(ids)).astype(np.int64)
                links += np.bincount(y, copies[x], len(ids)).astype(np.int64)
                root = union_pairs(len(ids), x, y, root)
        linked = np.flatnonzero(links)
        if len(linked):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked])], ["src", "dst", "links"])


def vector_components(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id)``, one row per row of ``vectors``.

    ``n_links`` counts the other rows within the cosine; ``component_id`` is
    the smallest id that links lead to, the row's own included.
    """
    v = F.col("vector")
    usable = F.coalesce((F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
                        & F.exists(v, lambda c: c != 0), F.lit(False))
    kind = "float" if dict(vectors.dtypes)[vector] == "array<float>" else "double"
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast(f"array<{kind}>").alias("vector"))
    # Minus zero and zero are equal components.
    rows = rows.withColumn("vector", F.transform("vector", lambda c: c + F.lit(0.0).cast(kind)))
    rows = rows.select("vec_id", "vector", F.when(usable, F.md5(F.to_json("vector").cast("binary"))).alias("same"))
    # The number of a different vector: 64 bits of its digest; the smallest row id cannot serve, ids may repeat.
    number = F.conv(F.substring("same", 1, 15), 16, 10).cast("long")
    different = reliable_checkpoint(rows.where("same is not null").groupBy(number.alias("vector_id"))
                                    .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"),
                                         F.first("vector").alias("vector")))
    lengths = F.size("vector")
    tiles = max(1, -(-different.count() // TILE))
    placed = (spread_over_tiles(different, F.xxhash64("vector_id"), F.lit(tiles))
              .select(F.xxhash64(lengths, "lo", "hi").alias("place"), (F.col("lo") == F.col("hi")).alias("own"),
                      "tile", "vector_id", "copies", "vector"))
    links = reliable_checkpoint(placed.repartition("place").sortWithinPartitions("place", "vector_id")
                                .mapInArrow(_tile_batches, "src long, dst long, links long"))
    components = connected_components(links)
    classed = (different.select("vector_id", "copies", "least_id")
               .join(links.groupBy(F.col("src").alias("vector_id")).agg(F.sum("links").alias("links")), "vector_id", "left")
               .join(components.withColumnRenamed("node", "vector_id"), "vector_id", "left")
               .withColumn("component", F.coalesce("component", "vector_id")))
    classed = reliable_checkpoint(classed)
    least = classed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    facts = (classed.withColumn("k", splittable_key("component"))
             .join(least.select(splittable_key("component").alias("k"), "component_id"), "k")
             .select(splittable_key("vector_id").alias("k"), "component_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Rows that link with nothing have keys of their own, so that they spread.
    key = F.coalesce(splittable_key(number), F.concat(F.lit("-"), F.xxhash64("vec_id").cast("string")))
    return (rows.select("vec_id", key.alias("k")).join(facts, "k", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
