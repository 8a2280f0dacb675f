"""Language, toxicity and personal data: held-out accuracy, gradients and brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from corpus import documents, odd_documents, rows_of, words
from pyspark.sql import functions as F

from courtside.llm import language_id, personal_data, toxicity

ALPHABETS = {"aa": "abcdeiou", "bb": "ghklmnrz", "cc": "éèçtuvwx"}


def written(rng, lang, count):
    return " ".join(words(rng, count, ALPHABETS[lang]))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(ALPHABETS)) for _ in range(150)]
    docs = documents(spark, [written(rng, lang, 40) for lang in langs]).drop("lang").join(
        spark.createDataFrame(list(enumerate(langs)), "doc_id long, lang string"), "doc_id")
    model = language_id.fit_language_model(docs)
    fresh = [written(rng, lang, 12) for lang in ALPHABETS for _ in range(20)]
    found = language_id.identify_language(model, spark, F.col("text"))
    got = rows_of(documents(spark, fresh).select("doc_id", found.alias("f")).select("doc_id", "f.*"))
    assert (got["lang"] == np.repeat(list(ALPHABETS), 20)).mean() > 0.95
    assert got["score"].between(0, 1).all()


def test_known_words_come_before_shorter_and_shorter_grams():
    model = language_id.BackoffModel(["a", "b"], {"cat": 0}, {"<ca": 1, "at>": 2, "z": 3}, np.zeros((4, 2), np.float32))
    assert model.terms_of("cat") == [0]
    assert model.terms_of("car") == [1]
    assert model.terms_of("zip") == [3]
    assert model.terms_of("qqq") == []


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert set(language_id.documents_with_language(docs).toPandas()["doc_id"].dropna()) == {3, 5, 6}
    empty = language_id.fit_language_model(docs.limit(0))
    assert docs.select(language_id.identify_language(empty, spark, F.col("text"))["lang"]).distinct().first()[0] == "und"


def test_network_gradient_matches_differences():
    network, rng = toxicity.Network(toxicity.Terms(), 1), np.random.default_rng(0)
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    gates, labels = rng.standard_normal((2, 6, 3 * toxicity.HIDDEN)), np.array([0, 1, 1, 0.0])
    tokens = rng.integers(0, 6, (4, 5))
    tokens[:, 0] = 1

    def loss():
        logits = network.forward(gates, tokens)[0]
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    slopes, to_gates = network.gradient(gates, tokens, labels)
    for values, slope in ((network.weights["state"], slopes["state"]), (network.weights["attention"], slopes["attention"]),
                          (network.weights["output"], slopes["output"]), (gates, to_gates)):
        at = tuple(s // 2 for s in values.shape)
        before, step = values[at], 1e-2
        values[at] = before + step
        high = loss()
        values[at] = before - step
        low = loss()
        values[at] = before
        assert np.isclose((high - low) / (2 * step), slope[at], rtol=0.05, atol=1e-5)


def test_windows_cover_every_word_and_overlap():
    rows = [np.arange(1, n + 1, dtype=np.int32) for n in (0, 1, 32, 33, 200)]
    windows, owners = toxicity.overlapping_windows(rows)
    for number, row in enumerate(rows):
        assert set(windows[owners == number].ravel()) - {0} == set(row.tolist())
    last = windows[owners == 4]
    assert all(set(a) & set(b) for a, b in zip(last, last[1:]))


def test_toxic_words_are_found_wherever_they_stand(spark):
    rng = random.Random(2)  # made-up words stand for insults, with endings that training has not seen

    def text(bad):
        found = words(rng, rng.randint(20, 200))
        for _ in range(bad):
            found.insert(rng.randrange(len(found)), "zzurk" + rng.choice(["", "a", "en", "oid", "ish", "er"]))
        return " ".join(found)

    labels = [i % 4 == 0 for i in range(400)]
    docs = documents(spark, [text(2 * bad) for bad in labels])
    known = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(labels)], "doc_id long, toxic int")
    network = toxicity.fit_toxicity(docs, known)
    fresh = documents(spark, [text(i % 2) for i in range(100)])
    scores = rows_of(fresh.select("doc_id", toxicity.toxicity(network, spark, F.col("text")).alias("score")))["score"]
    assert ((scores >= 0.3) == (np.arange(100) % 2 == 1)).mean() > 0.9
    odd = odd_documents(spark).select(toxicity.toxicity(network, spark, F.col("text")).alias("s")).toPandas()["s"]
    assert odd.between(0, 1).all() and len(odd) == 8


def test_toxicity_without_labels(spark):
    docs = odd_documents(spark)
    network = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(network, spark, F.col("text")).alias("s")).agg(F.max("s")).first()[0] < 0.3


#: Made-up personal data, whole and damaged.
PIECES = ["a.b@c.de", "x_%y@b.c-d_x@y.z", "@a@b@c.d", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.255", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "4111111111111111 12", "+1 (222) 333-4444", "+12", "+49 30 1234567 -", "12", "word", "é😀", "\n", " ", "+", "."]


def base_spans(text):
    found = []
    for order, (kind, pattern) in enumerate({
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in match.group() if "0" <= c <= "9"]
            checksum = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and max(map(int, match.group().split("."))) <= 255,
                    "card": 12 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), order, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_spans_match_the_patterns(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) + rng.choice(["", " ", ","]) for _ in range(12)) for _ in range(300)]
    rows, spans = personal_data.personal_data_spans(documents(spark, texts))
    found = rows.join(spans.filter("base"), "row").toPandas()
    got = {i: sorted(zip(g["start"], g["kind"], g["end"])) for i, g in found.groupby("id")}
    for i, text in enumerate(texts):
        assert got.get(i, []) == sorted((start, kind, end) for kind, start, end in base_spans(text)), text


def test_long_runs_take_linear_time_and_no_deep_stack(spark):
    texts = ["1" * 200_000, "a" * 200_000, "1-" * 100_000 + "1", "a@b" + ".c" * 100_000, "+1" + " " * 100_000, None, ""]
    _, spans = personal_data.personal_data_spans(documents(spark, texts))
    assert [tuple(r) for r in spans.select("kind", "start", "end").collect()] == [("email", 0, 200_003)]


def test_added_spans_lie_beside_the_base_spans(spark):
    texts = ["Call 555-123-4567 or write to joe [at] site [dot] com, not x@y.org", "order 555123456789012 key 1234567890"] * 30
    _, spans = personal_data.personal_data_spans(documents(spark, texts))
    found = {(r["kind"], r["start"], r["base"]) for r in spans.collect()}
    assert found == {("phone", 5, False), ("email", 30, False), ("email", 59, True)}
    assert personal_data.personal_data_spans(odd_documents(spark).limit(0))[1].count() == 0
