"""Turns a folder's ``documents`` into training data: filtered, without near copies and secrets, mixed, encoded.

``run(spark, folder)`` applies ``STAGES`` in order. Each stage takes the
documents that the one before it left, and its result is written as Parquet to
the shared checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import byte_bpe, credential_scan, near_copies, source_mix, text_rules
from dimflow.llm.queries import trusted_ids
from dimflow.plans.runtime import scratch_dir
from dimflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ratios = text_rules.fit_ratios(docs, trusted_ids(spark, folder))
    return text_rules.judge_texts(docs, ratios).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths set anew."""
    clean = credential_scan.redact_credentials(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that holds the sources' target weights; ``mix_place`` keeps it."""
    return source_mix.in_mixed_order(docs, place="mix_place")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its other columns, in the order of ``mix_place``."""
    if "mix_place" in docs.columns:  # files are read back in an order of their own
        docs = docs.repartitionByRange("mix_place").sortWithinPartitions("mix_place")
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_ranks())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents that are left after all stages; sort by ``mix_place`` to read them in the order of the mix."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
