"""What the jobs return for the stored tables, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from corpus import documents, rows_of, words
from test_text_models import base_spans
from tokenizers import Tokenizer

from courtside.llm import decontamination, html_text, language_id, packing, personal_data, span_dedup, toxicity


@pytest.fixture(scope="module")
def stored(spark, small):
    return rows_of(spark.read.parquet(f"{small}/documents.parquet"))


def test_personal_data_counts_and_digests(spark, small, stored):
    found = rows_of(personal_data.document_personal_data(spark, small))
    expected = [base_spans(text) for text in stored["text"]]
    listed = [",".join(f"{kind}:{start}:{end}" for kind, start, end in spans) for spans in expected]
    assert found["doc_id"].tolist() == stored["doc_id"].tolist() and any(listed)
    for kind in ("email", "ip", "card", "phone"):
        assert found[f"n_{kind}"].tolist() == [sum(k == kind for k, _, _ in spans) for spans in expected]
    assert found["base_sha256"].tolist() == [hashlib.sha256(spans.encode()).hexdigest() for spans in listed]
    assert all(set(filter(None, base.split(","))) <= set(spans.split(",")) for base, spans in zip(listed, found["spans"]))


def test_sequences_have_checksums_of_their_ids(spark, small, stored):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in zip(stored["doc_id"], stored["text"])}
    found = packing.document_sequences(spark, small).toPandas()
    assert found.groupby("doc_id")["length"].sum().to_dict() == {i: len(tokens) for i, tokens in ids.items()}
    for row in found.itertuples():
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes())


def test_a_quarter_of_the_documents_is_held_out_from_both_models(spark, small, stored):
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in stored["doc_id"]]
    languages, toxic = rows_of(language_id.document_languages(spark, small)), rows_of(toxicity.document_toxicity(spark, small))
    for found in (languages, toxic):
        assert found["doc_id"].tolist() == stored["doc_id"].tolist() and found["held_out"].tolist() == held_out
        assert found["score"].between(0, 1).all()
    known = stored["lang"].notna() & np.array(held_out)
    assert (languages["lang_pred"] == stored["lang"])[known].mean() > 0.95
    assert toxic["predicted"].tolist() == (toxic["score"] >= 0.3).astype(int).tolist()


def test_page_texts_count_code_points(spark, small):
    pages = rows_of(spark.read.parquet(f"{small}/pages.parquet"), "page_id")
    found = rows_of(html_text.page_texts(spark, small), "page_id")
    assert found[["page_id", "url"]].equals(pages[["page_id", "url"]])
    assert found["text"].tolist() == [html_text.main_text(html or "") for html in pages["html"]]
    assert found["n_chars"].tolist() == found["text"].map(len).tolist() and found["n_chars"].max() > 0


def test_documents_that_hold_a_test_item_word_for_word_are_found(spark, small, stored):
    items = spark.read.parquet(f"{small}/benchmark.parquet").toPandas()
    found = decontamination.document_contamination(spark, small).toPandas()
    pairs = {(i, item) for i, text in zip(stored["doc_id"], stored["text"])
             for item, sought in zip(items["item_id"], items["text"]) if sought and sought in (text or "")}
    assert pairs <= set(zip(found["doc_id"], found["item_id"]))
    assert found["similarity"].between(0.8, 1).all() and (found["end_word"] > found["start_word"]).all()


def test_cut_passages_match_a_search_by_their_words(spark):
    rng = random.Random(21)
    pool = [" ".join(words(rng, rng.randint(3, 12))) + "." for _ in range(40)]
    texts = [" ".join(rng.choice(pool) if rng.random() < 0.3 else " ".join(pool[(at := rng.randrange(36)):at + 4]) for _ in range(5)) for _ in range(60)]
    first, runs = {}, []
    for number, text in enumerate(texts):
        parts = span_dedup.sentences(text)
        for start, end in enumerate(span_dedup.run_ends(parts, 3, 12)):
            if end is not None:
                run = tuple(tuple(found) for _, found, _ in parts[start:end])
                runs.append((number, start, run))
                first.setdefault(run, (number, start))
    later = [[start for i, start, run in runs if i == number and first[run] != (i, start)] for number in range(len(texts))]
    expected = [span_dedup.cut(text, starts, 3, 12) for text, starts in zip(texts, later)]
    found = rows_of(span_dedup.without_repeated_spans(documents(spark, texts)))
    assert list(zip(found["text"], found["n_sentences"], found["n_removed"])) == expected
    assert 0 < sum(map(bool, later)) < len(texts)


def test_scores_of_an_index_are_those_of_the_bm25_formula():
    rng = np.random.default_rng(4)
    texts = [(rng.zipf(1.3, rng.integers(1, 60)) % 300).astype(np.uint32) for _ in range(80)]
    rarity, mean = rng.random(300), float(np.mean([len(text) for text in texts]))
    index = packing.ShardIndex(texts, rarity, mean)
    for query in texts[:10]:
        expected = [sum(rarity[term] * times * (packing.K1 + 1) / (times + packing.K1 * (1 - packing.B + packing.B * len(text) / mean))
                        for term in set(query.tolist()) if (times := text.tolist().count(term))) for text in texts]
        assert np.allclose(index.scores(query), expected)
