"""Near-copy classes of texts: dart-throwing weighted MinHash, banding, exact comparison.

Two texts are near copies when the weighted Jaccard similarity of their
shingles (five consecutive words, weighted by how often they occur) is at
least 0.8. Equal texts are one item from the start, so a text copied a million
times costs as much as one.

1. Every text gets a sparse weighted signature. Each occurrence of a shingle
   is a unit of weight; hashed darts fall on it over time, each dart hits one
   of ``BANDS * ROWS`` coordinates, and a coordinate keeps its earliest dart.
   Two texts agree on a coordinate with probability equal to their similarity.
2. Texts that agree on a whole band are joined into candidate clusters.
3. Inside a cluster every pair is compared: an upper bound from a matrix
   product over folded shingles first, the exact similarity where the bound
   allows a link. Large clusters are spread over tiles.
4. Classes are the connected components of the exact links.

Defined cases: a row whose text is null or has no words is a class of its own; a text of one to four words
is a single shingle; repeated rows stay and share a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.graph import connected_components, grouped_batches, splittable_key, spread_over_tiles, union_pairs
from dimflow.llm.texts import WORDS, mix, shingle_hashes, text_slices, token_hashes
from dimflow.plans.runtime import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at similarity 0.8 shares no band with probability 0.0006, one at 0.25 shares one with 0.0006.
BANDS, ROWS = 40, 8
TILE = 256  # texts per tile of a large cluster
FOLDED = 2048  # columns of the matrix product that bounds similarities
_U = np.uint64

# Chance that a unit area is hit by at most 0, 1, 2, ... darts (Poisson with mean 1), scaled to 32 bits.
_HITS = (np.cumsum(np.exp(-1.0) / np.cumprod(np.concatenate([[1.0], np.arange(1.0, 12.0)]))) * 2**32).astype(np.uint64)


def weighted_units(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per occurrence of a shingle in its text, sorted within the text, and each unit's text.

    The k-th occurrence of a shingle has the same hash in every text, so the
    weighted similarity of two texts is the plain one of their units.
    """
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((text << _U(44)) | (shingles >> _U(20)))
    if not len(keys):
        return keys, text.astype(np.int64)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    runs = np.flatnonzero(first)
    occurrence = np.arange(len(keys)) - np.repeat(runs, np.diff(np.append(runs, len(keys))))
    value = keys & _U((1 << 44) - 1)
    return mix(value + (occurrence.astype(np.uint64) << _U(44))), (keys >> _U(44)).astype(np.int64)


def dart_signatures(units: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Earliest dart per coordinate, as ``(n_texts, size)`` hashes; texts without units keep the largest value.

    Time runs in unit steps. A text looks at as many steps as give it about six
    darts per coordinate, then at further ones while a coordinate is empty.
    """
    weight = np.bincount(text, minlength=n_texts)
    empty = _U(2**64 - 1)
    best = np.full(n_texts * size, empty)
    done = np.zeros(n_texts, np.int64)
    open_texts = weight > 0
    while open_texts.any():
        steps = np.where(open_texts, -(-6 * size // np.maximum(weight, 1)), 0)
        chosen = np.flatnonzero(open_texts[text])
        per_unit = steps[text[chosen]]
        for part in np.array_split(np.arange(len(chosen)), max(1, int(per_unit.sum() >> 21))):
            reps = per_unit[part]
            at = np.repeat(chosen[part], reps)
            step = np.arange(len(at)) - np.repeat(np.cumsum(reps) - reps, reps) + done[text[at]]
            area = mix(units[at] + step.astype(np.uint64) * _U(0xD1342543DE82EF95))
            hits = np.searchsorted(_HITS, area >> _U(32), "right")
            darts = np.repeat(np.arange(len(at)), hits)
            nth = np.arange(len(darts)) - np.repeat(np.cumsum(hits) - hits, hits)
            dart = mix(area[darts] + (nth.astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15))
            slot = text[at[darts]] * size + ((dart & _U(0xFFFFFF)) * _U(size) >> _U(24)).astype(np.int64)
            # Time: the step, then the place within the step; the lowest bits tell darts of equal time apart.
            np.minimum.at(best, slot, (step[darts].astype(np.uint64) << _U(40)) | (dart >> _U(24)))
        done += steps
        open_texts &= (best.reshape(n_texts, size) == empty).any(axis=1)
    return best.reshape(n_texts, size)


def _units_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for i, j, data, offs in text_slices(column):
        words, bounds = token_hashes(data, offs, WORDS)
        yield *weighted_units(*shingle_hashes(words, bounds, SHINGLE_WORDS)), j - i


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column("text_id"), 0
        for units, text, n in _units_of(batch.column("text")):
            signature = dart_signatures(units, text, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
            for r in range(ROWS):
                band = mix(band * _U(0x9E3779B97F4A7C15) + signature[:, :, r])
            full = np.bincount(text, minlength=n) > 0
            values = pa.array(band[full].view(np.int64).ravel())
            bands = pa.ListArray.from_arrays(pa.array(np.arange(full.sum() + 1) * BANDS, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([ids.slice(at, n).filter(pa.array(full)), bands], ["text_id", "bands"])
            at += n


def linked_texts(columns: list[np.ndarray], similarity: float) -> np.ndarray:
    """Component of each text, given its sorted units: linked where the exact similarity is enough."""
    n = len(columns)
    sizes = np.array([len(u) for u in columns])
    text = np.repeat(np.arange(n), sizes)
    units = np.concatenate(columns)
    width = int(min(FOLDED, max(64, 1 << int(sizes.max()).bit_length() + 1)))
    folded = np.bincount(text * width + (units % _U(width)).astype(np.int64), minlength=n * width)
    folded = folded.reshape(n, width).astype(np.float32)
    # Common units are at most the product of the folded counts, so this bounds the similarity from above.
    common = np.minimum(folded @ folded.T, np.minimum(sizes[:, None], sizes[None]))
    bound = common / (sizes[:, None] + sizes[None] - common)
    a, b = np.nonzero(np.triu(bound >= similarity - 1e-6, 1))
    order = np.argsort(-bound[a, b], kind="stable")
    a, b = a[order], b[order]
    root = np.arange(n)
    while len(a):
        take = min(len(a), 64)
        hit = np.zeros(take, bool)
        for k in range(take):
            x, y = columns[a[k]], columns[b[k]]
            both = len(np.intersect1d(x, y, assume_unique=True))
            hit[k] = both >= similarity * (len(x) + len(y) - both)
        root = union_pairs(n, a[:take][hit], b[:take][hit], root)
        a, b = a[take:], b[take:]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in grouped_batches(batches, "place"):
        columns: list[np.ndarray] = []
        for units, text, n in (x for c in group.column("text").chunks for x in _units_of(c)):
            columns += [np.sort(u) for u in np.split(units, np.searchsorted(text, np.arange(1, n)))]
        root = linked_texts(columns, MIN_SIMILARITY)
        moved = np.flatnonzero(root != np.arange(len(root)))
        ids = group.column("text_id").combine_chunks()
        if len(moved):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(root[moved]))], ["src", "dst"])


def text_identity(text: str = "text"):
    """128-bit identity of a text; null counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def near_copy_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(text_id, class_text)`` for every text that has a near copy among different texts."""
    texts = docs.select(text_identity(text).alias("text_id"), F.col(text).alias("text"))
    bands = stored(
        texts.mapInArrow(_band_batches, "text_id string, bands array<bigint>").dropDuplicates(["text_id"]), "bands")
    members = bands.select(F.explode("bands").alias("band"), "text_id")
    shared = (members.groupBy("band").agg(F.min("text_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select(splittable_key("band").alias("k"), "first"))
    candidates = (members.withColumn("k", splittable_key("band")).join(shared, "k")
                  .where("text_id <> first").select(F.col("text_id").alias("src"), F.col("first").alias("dst")).distinct())
    clusters = stored(connected_components(candidates), "clusters")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    clusters = (clusters.withColumn("k", splittable_key("component"))
                .join(sizes.select(splittable_key("component").alias("k"), "size"), "k")
                .select(F.col("node").alias("text_id"), "component", "size"))
    # Copies collapse before the shuffle, so a text with very many of them fills no task.
    involved = texts.dropDuplicates(["text_id"]).join(clusters, "text_id")
    tiles = F.ceil(F.col("size") / TILE)
    placed = (spread_over_tiles(involved, F.xxhash64("text_id"), tiles)
              .select(F.xxhash64("component", "lo", "hi").alias("place"), "text_id", "text"))
    links = (placed.repartition("place").sortWithinPartitions("place", "text_id")
             .mapInArrow(_link_batches, "src string, dst string"))
    return connected_components(links).select(F.col("node").alias("text_id"), F.col("component").alias("class_text"))


def _classed_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per row: its id, its text's identity, and its class (that of the text; a wordless row has its own)."""
    linked = near_copy_texts(docs, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_identity(text).alias("text_id"),
                       (~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).alias("wordless"))
    return stored(rows.join(linked, "text_id", "left").withColumn("class_text", F.coalesce("class_text", "text_id")), "classes")


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_id, class_id)``, one row per row of ``docs``.

    ``class_id`` is the smallest id in the class of near copies.
    """
    rows = _classed_rows(docs, doc_id, text)
    least = rows.groupBy("class_text").agg(F.min("doc_id").alias("class_id"))
    return (rows.withColumn("k", splittable_key("class_text"))
            .join(least.select(splittable_key("class_text").alias("k"), "class_id"), "k")
            .select("doc_id", "text_id", F.when(F.col("wordless"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id")))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row kept of each class: that with the smallest id.

    Texts without words are no copies of one another; all their rows stay.
    """
    def row_key(id_col: str, text_id) -> Column:
        return F.concat_ws(":", text_id, F.col(id_col).cast("string"))

    rows = _classed_rows(docs, doc_id, text).where("not wordless")
    kept = (rows.groupBy("class_text")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")).alias("c"))
            .select("c.*").select(row_key("doc_id", F.col("text_id")).alias("_row_key")))
    worded = F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    chosen = (docs.where(worded).withColumn("_row_key", row_key(doc_id, text_identity(text)))
              .join(kept, "_row_key").dropDuplicates(["_row_key"]))
    return chosen.select(*docs.columns).unionByName(docs.where(~worded))
