"""Token files: random access, exact round trips and the ids of the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents, odd_documents
from pyspark.sql import types as T
from tokenizers import Tokenizer

from courtside.llm.token_files import Codes, Encoder, TokenFile, document_tokens, stored_documents, write_token_file, write_token_files


def codes_of(ids: np.ndarray) -> Codes:
    codes = Codes()
    for part in np.array_split(ids, 3):
        codes.add(part)
    return codes


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("highest", [1, 255, 256, 49_408, 1 << 24, (1 << 32) - 1])
def test_every_token_and_run_is_read_back(highest):
    rng = np.random.default_rng(highest)
    ids = (rng.random(5000) ** 4 * highest).astype(np.uint32)
    ids[rng.integers(0, 5000, 20)] = highest
    sink = pa.BufferOutputStream()
    write_token_file(sink, pa.RecordBatch.from_arrays([pa.array(["a", None]), pa.array([0, 5000])], names=["id", "end"]), codes_of(ids))
    file = TokenFile(sink.getvalue())
    assert file.documents.to_pylist() == [{"id": "a", "end": 0}, {"id": None, "end": 5000}] and file.size == 5000
    assert np.array_equal(file.ids(0, 5000), ids)
    assert [file.token(i) for i in range(0, 5000, 37)] == ids[::37].tolist()
    for start, stop in rng.integers(0, 5001, (200, 2)):
        assert np.array_equal(file.ids(min(start, stop), max(start, stop)), ids[min(start, stop):max(start, stop)])


def test_an_empty_file_has_no_tokens():
    sink = pa.BufferOutputStream()
    write_token_file(sink, pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names=["id", "end"]), codes_of(np.zeros(0, np.uint32)))
    assert len(TokenFile(sink.getvalue()).ids(0, 0)) == 0


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_are_those_of_whole_texts(name, by_word):
    texts = [None, "", " ", "Don't STOP!! it's 42nd, (l'Été)\n\tnew line x", "été, İstanbul ẞ ok​ay", "<|endoftext|> a<|startoftext|>b,'s",
             "日本語のテキスト。中文，标点", "a'b''s ''ve x'''ll", "x" * 3000, "one two, " * 700_000, "\x1c\x1d a\x85b"]
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = Encoder(file.read(), 2)
    assert encoder.by_word == by_word
    parts = list(encoder.encode(pa.array(texts)))
    ids, sizes = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    whole = Tokenizer.from_file(tokenizer_file(name))
    expected = [[*whole.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert sizes.tolist() == [len(e) for e in expected]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_stored_documents_have_exact_places_and_checksums(spark, small):
    found = document_tokens(spark, small).toPandas().sort_values("doc_id")
    docs = spark.read.parquet(f"{small}/documents.parquet").toPandas().sort_values("doc_id")
    whole = Tokenizer.from_file(tokenizer_file())
    ids = [np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for text in docs["text"]]
    assert found["doc_id"].tolist() == docs["doc_id"].tolist()
    assert found["n_tokens"].tolist() == [len(i) for i in ids]
    assert found["start"].tolist() == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    assert found["ids_crc32"].tolist() == [zlib.crc32(i.tobytes()) for i in ids]


def test_odd_rows_are_stored_as_often_as_they_come(spark, tmp_path):
    docs = odd_documents(spark).unionByName(documents(spark, ["one two " * 600_000] * 3, first=7))
    files = write_token_files(docs.repartition(3), str(tmp_path / "many"), tokenizer_file(), file_ids=1000)
    found = stored_documents(spark, files, T.LongType()).toPandas().sort_values("start")
    assert found["doc_id"].fillna(-1).tolist() == [-1, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9] and len(files) > 2
    assert found["start"].tolist() == [0, *found["n_tokens"].cumsum()[:-1].tolist()]
    assert found["n_tokens"].tolist()[1:3] == [1, 1]
    assert write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file()) == []
    assert stored_documents(spark, [], T.LongType()).count() == 0
    one = write_token_files(documents(spark, ["Only one."]), str(tmp_path / "one"), tokenizer_file())
    assert len(one) == 1 and one[0][1] == 0
