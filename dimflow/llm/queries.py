"""The operators applied to whole tables of a folder: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import (byte_bpe, credential_scan, language_profiles, license_notices, near_copies, quality_net, source_mix,
                         text_rules, vector_links)
from dimflow.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, that no label may be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that favours small sources."""
    return source_mix.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the texts that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles.learn_profiles(docs.where(~held_out()))
    asked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return language_profiles.predict_languages(asked, profiles)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    found = vector_links.vector_components(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class of every document, and whether it is the one to keep."""
    found = near_copies.near_copy_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return text_rules.judge_corpus(docs, trusted_ids(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vectors = quality_net.learn_word_vectors(docs)
    network = quality_net.learn_network(docs, read_table(spark, folder, "labels").where(~held_out()), vectors)
    asked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return quality_net.score_texts(asked, vectors, network).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's token ids, and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers of the strong kinds, a digest of those, and all places."""
    found = credential_scan.find_credentials(read_table(spark, folder, "documents").select("doc_id", "text"))

    def number(kind: int) -> Column:
        return F.size(F.filter("credentials", lambda x: x["rank"] == kind)).cast("long")

    strong = F.filter("credentials", lambda x: x["rank"] < 3)
    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(credential_scan.spans_text(strong), 256).alias("base_sha256"),
                        credential_scan.spans_text(F.col("credentials")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: words, places and labels of the main names, all labels, and a score."""
    found = license_notices.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    main = F.filter("licenses", lambda x: x["main"])
    starts = F.transform(main, lambda x: x["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(main).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        license_notices.label_text(main).alias("base_labels"),
                        license_notices.label_text(F.col("licenses")).alias("labels"),
                        license_notices.license_score(F.col("licenses")).alias("score"))
