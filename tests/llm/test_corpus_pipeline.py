"""The order of the mix outlasts writing and reading. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from dimflow.llm import source_mix


def test_order_of_the_mix_is_kept(spark, tmp_path):
    # Later rows are longer, so that later files are larger and are read first.
    rows = [(i, "abc"[i % 7 % 3], f"{i} " * (1 + i)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    places = source_mix.mix_sources(docs).orderBy("mix_block", "mix_row")
    expected = [r.doc_id for r in places.select("doc_id").collect()]
    corpus_pipeline.mix_by_source(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode_documents(spark, mixed, "")
    assert [r.doc_id for r in encoded.select("doc_id").collect()] == expected
    encoded.write.parquet(str(tmp_path / "encoded"))
    again = spark.read.parquet(str(tmp_path / "encoded"))
    assert [r.doc_id for r in again.orderBy("mix_place").select("doc_id").collect()] == expected
    assert again.select("mix_place").distinct().count() == len(rows)
