"""Round-trip tests for serializing documents into text batches."""

from __future__ import annotations

from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from vigia.llm.batches import SLICE_BYTES
from vigia.llm.parcels import opened, materialize_text_batches


def test_every_row_appears_in_exactly_one_batch(spark):
    texts = [*EDGE_CASE_TEXTS, *["long " * (SLICE_BYTES // 4)] * 2]
    batches = materialize_text_batches(documents(spark, texts).coalesce(1)).toArrow()
    actual = [
        (row["doc_id"], row["text"], text)
        for rows, batch_texts in map(opened, batches["content"])
        for row, text in zip(rows.to_pylist(), batch_texts.to_pylist(), strict=True)
    ]
    assert sorted(actual) == [
        (doc_id, text, text or "") for doc_id, text in enumerate(texts)
    ]
    assert len(batches["batch"].unique()) == len(batches) > 1
    assert batches["content"].nbytes < SLICE_BYTES / 10


def test_invalid_utf8_is_replaced_in_text_but_preserved_in_row(spark):
    # Deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    rows, texts = opened(materialize_text_batches(docs).toArrow()["content"][0])
    assert rows.field("text").cast("binary").to_pylist() == [b"a\xffb"]
    assert texts.to_pylist() == ["a\ufffdb"]
