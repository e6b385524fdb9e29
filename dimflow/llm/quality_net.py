"""Quality classifier: random-indexing word vectors, pooled, and a small calibrated network.

Every token has a sparse random index vector. A token's context vector is the
sum of the index vectors of its neighbours over the whole corpus. A text is
the mean of its tokens' context and index vectors; a two-layer network turns
that into a logit, which a temperature fitted on held-back rows calibrates.

Tokens are hashed to ``BUCKETS``, so the model's size does not depend on the
corpus. Word vectors use every text; the network is fitted on at most
``TRAINING_ROWS`` labelled texts.

Defined cases: a text that is null or has no token is the zero vector and gets
that vector's score; without labels of both kinds every score is the share of
label 1, or 0.5 without any; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dimflow.llm.texts import WORDS_AND_SIGNS, mix, text_slices, token_hashes

BUCKETS = 1 << 14
WIDTH = 32  # columns of an index or context vector
ONES = 4  # entries of +1 or -1 in an index vector
TRAINING_ROWS = 20_000
HIDDEN = 32
EXTRAS = 3  # further inputs of the network, see pooled()
_U = np.uint64


def index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Columns and signs of the entries of every bucket's index vector."""
    random = mix(np.arange(1, BUCKETS * ONES + 1, dtype=np.uint64)).reshape(BUCKETS, ONES)
    return (random % _U(WIDTH)).astype(np.int64), np.where(random >> _U(63), 1.0, -1.0)


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, data, offs in text_slices(column):
        hashes, bounds = token_hashes(data, offs, WORDS_AND_SIGNS)
        yield (hashes % _U(BUCKETS)).astype(np.int64), bounds


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns, signs = index_entries()
    total = np.zeros(BUCKETS * WIDTH)
    for batch in batches:
        for tokens, bounds in _tokens(batch.column(0)):
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            near = np.flatnonzero(text[1:] == text[:-1])
            for word, other in ((tokens[near], tokens[near + 1]), (tokens[near + 1], tokens[near])):
                for k in range(ONES):
                    total += np.bincount(word * WIDTH + columns[other, k], signs[other, k], len(total))
    total = total.reshape(BUCKETS, WIDTH)
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(WIDTH))],
                                     ["bucket", *(f"c{k}" for k in range(WIDTH))])


def learn_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """``BUCKETS x 2 WIDTH``: context vectors from all texts, scaled to length one, then index vectors."""
    names = [f"c{k}" for k in range(WIDTH)]
    sums = (docs.select(text).mapInArrow(_context_batches, "bucket long, " + ", ".join(f"{c} double" for c in names))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in names]).toPandas())
    context = np.zeros((BUCKETS, WIDTH))
    context[sums["bucket"].to_numpy(np.int64)] = sums[names].to_numpy(float)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    columns, signs = index_entries()
    index = np.zeros((BUCKETS, WIDTH))
    np.add.at(index, (np.arange(BUCKETS)[:, None], columns), signs)
    return np.hstack([context, index / np.sqrt(ONES)]).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Mean word vector of each text, the lengths of its two halves, and the share of tokens that repeat the one before."""
    for tokens, bounds in _tokens(column):
        out = np.zeros((len(bounds) - 1, vectors.shape[1] + EXTRAS), np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        for i in range(0, len(tokens), 1 << 18):  # bounds the gathered rows however long a text is
            part = tokens[i:i + (1 << 18)]
            rows = filled[(bounds[filled] < i + len(part)) & (bounds[filled + 1] > i)]
            out[rows, :-EXTRAS] += np.add.reduceat(vectors[part], np.maximum(bounds[rows] - i, 0), axis=0)
        out[:, :-EXTRAS] /= np.maximum(np.diff(bounds), 1)[:, None]
        half = vectors.shape[1] // 2
        out[:, -3] = np.linalg.norm(out[:, :half], axis=1)
        out[:, -2] = np.linalg.norm(out[:, half:-EXTRAS], axis=1)
        again = np.concatenate([[0], np.cumsum(np.diff(tokens, prepend=-1) == 0)])[bounds]
        out[:, -1] = np.diff(again) / np.maximum(np.diff(bounds), 1)
        yield out


@dataclass
class Network:
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]  # hidden weights and bias, output weights and bias
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 7) -> Network:
    """Fit on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    width = x.shape[1] if x.ndim == 2 else 1
    share = float(y.mean()) if len(y) else 0.5
    constant = Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(
        np.log(max(share, 1e-6) / max(1 - share, 1e-6)))])
    if len(np.unique(y)) < 2:
        return constant
    order = rng.permutation(len(y))
    held, rows = order[:len(y) // 5], order[len(y) // 5:]
    net = Network(x[rows].mean(axis=0), x[rows].std(axis=0) + 1e-3,
                  [rng.normal(size=(width, HIDDEN)) * np.sqrt(2 / width), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())])
    scaled = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(rows), max(1, len(rows) // 256)):
            w1, b1, w2, b2 = net.weights
            hidden = np.maximum(scaled[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[part]) / len(part)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [scaled[part].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for k, slope in enumerate(slopes):  # Adam
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                net.weights[k] = net.weights[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def learn_network(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> Network:
    """Fit on the texts that ``labels`` marks 0 or 1, at most ``TRAINING_ROWS`` of them, chosen by hash."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = (labels.select(F.col(doc_id).alias("_labelled"), F.col(label).cast("double").alias("y"))
              .where("y in (0, 1) and _labelled is not null").orderBy(F.xxhash64("_labelled"), "_labelled", "y").limit(TRAINING_ROWS))
    labelled = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
                .join(F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("_text", "y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype("<f4") for x in pooled(batch.column(0), shared.value)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in np.concatenate(found)], pa.binary()), batch.column(1)], ["x", "y"])

    rows = labelled.mapInArrow(run, "x binary, y double").toPandas().sort_values(["x", "y"])
    x = np.frombuffer(b"".join(rows["x"]), "<f4").reshape(len(rows), -1) if len(rows) else np.zeros((0, vectors.shape[1] + EXTRAS))
    return fit_network(x.astype(float), rows["y"].to_numpy(float))


def score_texts(docs: DataFrame, vectors: np.ndarray, network: Network, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score``: the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))
    others = [f for f in docs.schema.fields if f.name not in (text, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, net = shared.value
        for batch in batches:
            found = [np.broadcast_to(net.scores(x.astype(float)), len(x)) for x in pooled(batch.column(0), words)]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(found))], [*(f.name for f in others), "score"])

    schema = StructType([*others, StructField("score", DoubleType())])
    return docs.select(text, *[F.col(f"`{f.name}`") for f in others]).mapInArrow(run, schema)
