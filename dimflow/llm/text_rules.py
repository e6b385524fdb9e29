"""Quality rules for texts: plain counts, and a likelihood ratio of hashed n-grams.

A text is rejected when it is too short or mostly repeats itself, or when its
n-grams look less like trusted texts than like the raw corpus. How much less is
allowed follows from the spread of the trusted texts themselves.
For the latter, hashed n-grams are counted over the whole corpus and over
trusted texts, apart for two kinds: the two characters on either side of every gap between
words, and every three characters in a row inside words. A text's score is the
mean log-likelihood ratio of its n-grams under the two multinomials, so long and
short texts compare; the kind with the lower mean decides, so neither long runs
without gaps nor odd word ends are outweighed by the other kind. Everything
runs on built-in functions.

Defined cases: a null text counts as empty, and an empty text fails the plain
rules; without any trusted text every ratio is 0 and rejects nothing;
repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dimflow.llm.columns import free_names
from dimflow.plans.runtime import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16  # hashed n-grams of a kind, a power of two; bounds the model whatever the corpus
PRIOR = 0.25  # weight of the raw corpus in the trusted multinomial
# The threshold lies below the lowest trusted texts, by their distance from the middle ones.
LOW_SHARE = 0.01
MARGIN = 2.0
LEAST_SPREAD = 0.2

LONG_WORD = 256  # characters up to which n-grams are cut out of a word by position
PIECE = 1 << 16  # characters of a longer word whose n-grams are listed at a time

# Matches look ahead for the n-gram and take its first character, so that the next n-gram may overlap it.
_INSIDE = r"(?s)(?=([^\x20\x09-\x0D]{3}))."


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratios by bucket, for n-grams around gaps and inside words, and what follows from them."""

    gaps: list[float]
    inside: list[float]
    threshold: float  # mean ratio below which a text is unlike the trusted ones


def computed_once(value: Column) -> Column:
    """``value``, tied to the partition number so that the optimizer leaves it where it is.

    A filter on a column is otherwise moved below the steps that make it, with
    all of them copied into the condition, where whole lists of words would be
    computed again for every word.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def _words(text: Column) -> Column:
    for blank in "\t\n\x0b\f\r":  # far quicker than splitting by a pattern
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _repeated_words(starts: Column) -> Column:
    """Words covered by windows of three that occur again, from the sorted starts of those windows."""
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                       lambda a, s: F.struct((a["n"] + F.least(F.lit(3), s - a["last"])).alias("n"), s.alias("last")),
                       lambda a: a["n"])


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    counted, words = _counted(docs, text)
    return counted.drop(words)


def _counted(docs: DataFrame, text: str) -> tuple[DataFrame, str]:
    """The counts, and the name of a further column with the words."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    names = free_names(docs, "_words", "_lines", "_hashes", "_windows", "_starts")
    w, own_lines, h, v, s = map(F.col, names)
    step = docs.withColumns({names[0]: _words(t), names[1]: lines})
    # Hashes of all windows of three words; most texts repeat none and need no sorting.
    step = step.withColumn(names[2], F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    step = step.withColumn(names[3], F.when(F.size(F.array_distinct(h)) < F.size(h), placed))
    again = F.filter(v, lambda x, k: F.coalesce(F.get(v, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(v, k + 1)["h"] == x["h"], F.lit(False)))
    step = step.withColumn(names[4], F.sort_array(F.transform(again, lambda x: x["i"])))
    step = step.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long"),
        "n_repeat_words": computed_once(F.coalesce(_repeated_words(s), F.lit(0)).cast("long")),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return step.withColumn("base_failed", failed).drop(*names[1:]), names[0]


def gap_buckets(words: Column) -> Column:
    """Buckets of the n-grams around gaps: the last two characters of every word with the first two of the next one."""
    gaps = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, gaps), F.slice(words, 2, gaps),
                      lambda x, y: _bucket(F.substring(x, -2, 2), F.substring(y, 1, 2)))


def inner_ngrams(text: Column) -> Column:
    """Every three characters in a row inside the words of a text."""
    return F.regexp_extract_all(text, F.lit(_INSIDE), F.lit(1))


def _bucket(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def fit_ratios(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> RatioModel:
    """Log-likelihood ratio of each bucket, trusted texts against the whole corpus.

    ``trusted_ids`` has one column of ids. All of ``docs`` is counted, and all
    trusted texts are learned from and scored for the threshold. To judge
    ``docs`` itself, :func:`judge_corpus` scores each text only once.
    """
    model = _counted_ratios(docs, trusted_ids, doc_id, text)
    trusted = _of_trusted(docs, trusted_ids, doc_id).select(F.coalesce(text, F.lit("")).alias("t"))
    return replace(model, threshold=_threshold(trusted.select(ngram_ratio(_words(F.col("t")), model).alias("ngram_ratio"))))


def _ids(trusted_ids: DataFrame) -> DataFrame:
    return F.broadcast(trusted_ids.toDF("_trusted").dropna().distinct())  # far smaller than the texts, which stay where they are


def _of_trusted(docs: DataFrame, trusted_ids: DataFrame, doc_id: str) -> DataFrame:
    return docs.join(_ids(trusted_ids), F.col(doc_id) == F.col("_trusted"), "left_semi")


def _counted_ratios(docs: DataFrame, trusted_ids: DataFrame, doc_id: str, text: str) -> RatioModel:
    """The model without a threshold: it rejects nothing."""
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    marked = texts.join(_ids(trusted_ids), F.col("_id") == F.col("_trusted"), "left").select(
        _words(F.coalesce("_text", F.lit(""))).alias("w"), F.col("_trusted").isNotNull().cast("int").alias("t"))
    # For explode, the optimizer would add a filter that computes the words a second time.
    sums = [F.count(F.lit(1)).alias("raw"), F.sum("t").alias("trusted")]
    gaps = marked.select(F.explode_outer(gap_buckets(F.col("w"))).alias("bucket"), "t").groupBy("bucket").agg(*sums).where("bucket is not null")
    # Equal words are counted first and taken apart once.
    parts = stored(marked.select(F.explode_outer("w").alias("part"), "t").groupBy("part").agg(*sums).where("part is not null"), "word-counts")
    inside = (parts.select("raw", "trusted", F.explode_outer(inner_ngrams(F.col("part"))).alias("ngram")).where("ngram is not null")
              .groupBy(_bucket(F.col("ngram")).alias("bucket")).agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")))
    around, inner = _ratios(gaps.collect()), _ratios(inside.collect())  # at most one row per bucket
    return RatioModel(around, inner, -math.inf)


def _threshold(trusted: DataFrame) -> float:
    """The least ``ngram_ratio`` that passes, from those of all trusted texts."""
    ratio = F.round("ngram_ratio", 4)  # rounded, so that few values are counted
    low, middle = trusted.agg(F.percentile(ratio, F.array(F.lit(LOW_SHARE), F.lit(0.5)))).first()[0] or (-math.inf, 0.0)
    return low - MARGIN * (middle - low + LEAST_SPREAD) if low > -math.inf else low


def _ratios(counts: list[Row]) -> list[float]:
    raw, trusted = sum(r.raw for r in counts), sum(r.trusted for r in counts)
    if not trusted:
        return [0.0] * BUCKETS
    # The raw distribution serves as prior, so that n-grams new to a small trusted set cost a bounded amount.
    ratios = [math.log(PRIOR / (1 + PRIOR))] * BUCKETS
    for r in counts:
        ratios[r.bucket] = math.log((r.trusted / trusted / (r.raw / raw) + PRIOR) / (1 + PRIOR))
    return ratios


def _numbers(values: list[float]) -> Column:
    """A constant array; as text, since one literal per number would make the plan very large."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>")


def _sum_of(items: Column, ratios: list[float], bucket: Callable[[Column], Column] = lambda b: b, start: Column | None = None) -> Column:
    model = _numbers([round(x, 4) for x in ratios])
    return F.aggregate(items, F.lit(0.0) if start is None else start, lambda a, x: a + F.get(model, bucket(x)))


def _inner_sum(words: Column, ratios: list[float]) -> Column:
    """Sum over the n-grams inside words.

    They are cut out by position, which is quickest but counts characters from the
    start of the word. So long words are matched by a pattern, in pieces that share
    two characters, so that each n-gram begins in one of them.
    """
    def of_long(total: Column, word: Column) -> Column:
        pieces = F.sequence(F.lit(0), F.floor(F.length(word) / PIECE).cast("int"))
        return F.aggregate(pieces, total, lambda a, i: _sum_of(
            inner_ngrams(F.substring(word, i * PIECE + 1, F.lit(PIECE + 2))), ratios, _bucket, a))

    def of_word(total: Column, word: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(word) - 2)
        short = _sum_of(starts, ratios, lambda i: _bucket(F.substring(word, i, F.lit(3))), total)
        return F.when(F.length(word) < 3, total).when(F.length(word) <= LONG_WORD, short).otherwise(of_long(total, word))

    return F.aggregate(words, F.lit(0.0), of_word)


def ngram_ratio(words: Column, model: RatioModel) -> Column:
    """Mean ratio of a text's n-grams, of the kind that has the lower one; a kind without n-grams has 0."""
    n_inside = F.aggregate(words, F.lit(0), lambda a, x: a + F.greatest(F.length(x) - 2, F.lit(0)))
    return F.least(F.coalesce(F.try_divide(_sum_of(gap_buckets(words), model.gaps), F.size(words) - 1), F.lit(0.0)),
                   F.coalesce(F.try_divide(_inner_sum(words, model.inside), n_inside), F.lit(0.0)))


def judge_texts(docs: DataFrame, model: RatioModel, text: str = "text") -> DataFrame:
    """Add the counts of :func:`text_counts`, ``ngram_ratio`` (the lower mean of the two kinds) and ``kept``."""
    return _with_verdict(_scored(docs, model, text), model.threshold)


def judge_corpus(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge ``docs`` by what :func:`fit_ratios` learns from it; the columns are those of :func:`judge_texts` without the text.

    Every text is scored once. The scores are stored, and the threshold is taken from them.
    """
    scored = stored(_scored(docs, _counted_ratios(docs, trusted_ids, doc_id, text), text).drop(text), "text-scores")
    return _with_verdict(scored, _threshold(_of_trusted(scored, trusted_ids, doc_id)))


def _scored(docs: DataFrame, model: RatioModel, text: str) -> DataFrame:
    judged, words = _counted(docs, text)
    return judged.withColumn("ngram_ratio", computed_once(ngram_ratio(F.col(words), model))).drop(words)


def _with_verdict(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("ngram_ratio") >= threshold))
