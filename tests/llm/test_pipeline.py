"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from corpus import words


def test_pipeline_keeps_clean_documents_without_labels_or_ids(spark, scratch):
    rng = random.Random(2)
    clean, leak = [" ".join(words(rng, 120)) for _ in range(6)], " ".join(words(rng, 30))
    rows = [(None, clean[0]), (None, clean[1]), (None, f"{clean[5]} {leak}"), (3, clean[2]), (3, clean[3]), (3, clean[3]), (4, clean[4]), (5, None), (6, "12")]
    for name, documents in (("odd", rows), ("empty", [])):
        root = os.path.join(scratch, f"pipeline-{name}")
        (spark.createDataFrame([(i, text, None, None, 1, "x") for i, text in documents], "doc_id long, text string, lang string, source string, n_chars long, id string")
         .write.parquet(f"{root}/documents.parquet"))
        spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        packed = corpus_pipeline.run(spark, root).toPandas()
        starts = sorted(packed.loc[packed["start"] == 0, "doc_id"].fillna(-1).astype(int))
        assert starts == ([-1, -1, 3, 3, 4] if documents else [])


def test_pipeline_drops_copies_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(1)
    clean = [" ".join(words(rng, 120)) for _ in range(12)]
    leak = " ".join(words(rng, 30))
    texts = clean + [clean[0].upper(), clean[1], f"{clean[2]} {leak} {clean[3]}", "123 456", None]
    root = os.path.join(scratch, "pipeline-corpus")
    rows = [(i, text, "en" if i % 2 else None, "made up", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, root).toPandas()
    assert set(packed["doc_id"]) == set(range(2, 12)) | {12, 13}
