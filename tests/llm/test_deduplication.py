"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from corpus import documents, odd_documents, rows_of, words

from courtside.llm import exact_dedup, simhash, span_dedup
from courtside.llm.components import connected_components


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_hash_of_a_text_is_composed_from_any_pieces():
    rng = random.Random(1)
    text = rng.randbytes(20_000)
    for cut in (0, 1, 4096, 9999, 20_000):
        pieces = [exact_dedup.polynomial_hashes(part) for part in (text[:cut], text[cut:])]
        assert exact_dedup.combine(*pieces, len(text) - cut) == exact_dedup.polynomial_hashes(text)
    slow = 0
    for byte in text:
        slow = (slow * exact_dedup.BASES[0] + byte + 1) % exact_dedup.MODULUS
    assert exact_dedup.polynomial_hashes(text)[0] == slow


def test_exact_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = [rng.choice(["Abc", "abc", "ABC é", "abc É", "abc é", None, "", "z" * 200_000, "Z" * 200_000]) for _ in range(60)]
    found = rows_of(exact_dedup.exact_duplicates(documents(spark, texts)))
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(i)
    assert found["doc_id"].tolist() == list(range(60))
    for row in found.itertuples():
        group = groups[lowered(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(lowered(texts[row.doc_id]).encode()).hexdigest()


def test_texts_with_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    def colliding(digests, label):
        return staged(digests.withColumn("fingerprint", F.lit(1).cast("long")), label) if label == "text-digests" else staged(digests, label)

    staged = exact_dedup.staged
    monkeypatch.setattr(exact_dedup, "staged", colliding)
    found = rows_of(exact_dedup.exact_duplicates(documents(spark, ["abc", "abd", "ABC", "xyz"])))
    assert found["keep_id"].tolist() == [2, 1, 2, 3]


def test_deduplicated_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    kept = exact_dedup.deduplicate_exactly(docs)
    assert kept.schema == docs.schema
    assert sorted(kept.toPandas()["doc_id"].dropna()) == [2, 4, 5, 6]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_different_texts_without_an_id_or_under_one_all_stay(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 60)) for _ in range(7)]
    near = texts[6] + " more"
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2].upper()), (5, texts[3]), (5, texts[4]), (5, texts[4]),
            (5, texts[6]), (3, near), (6, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = exact_dedup.deduplicate_exactly(docs)
    assert sorted(t.lower() for t in once.toPandas()["text"]) == sorted([*texts[:5], texts[6], near])
    kept = simhash.one_of_each_group(docs).toPandas()
    assert sorted(t.lower() for t in kept["text"]) == sorted([*texts[:5], near])


def test_large_groups_can_be_split_between_tasks(spark, capfd):
    """With low thresholds, the joins of a group that holds most rows are split."""
    rng = random.Random(12)
    shared = " ".join(" ".join(words(rng, 12)) + "." for _ in range(4))
    docs = documents(spark, [f"{' '.join(words(rng, 9))}. {shared}" for _ in range(3000)] + [shared] * 3000).repartition(12)
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = exact_dedup.exact_duplicates(docs)
        assert found.filter("kept").count() == 3001
        found.collect()
        found.explain()
        assert "skew=true" in capfd.readouterr().out
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def brute_simhash(text):
    found = lowered(text).split()
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints, ids, budget):
    lead = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if (x ^ y).bit_count() <= budget and lead[a] > lead[b]:
                    lead[a], changed = lead[b], True
    return lead


@pytest.mark.parametrize("max_bucket", [200_000, 5])
def test_near_duplicates_match_brute_force(spark, max_bucket):
    rng = random.Random(3)
    base = [words(rng, 150) for _ in range(12)]
    texts = [None, "", "One", "one TWO"]
    for _ in range(60):
        edited = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = "edited"
        texts.append(" ".join(edited))
    found = rows_of(simhash.near_duplicates(documents(spark, texts, 10), max_bucket=max_bucket))
    prints = [brute_simhash(t) for t in texts]
    assert [int(f, 16) for f in found["fingerprint"]] == prints and found["fingerprint"].str.len().eq(16).all()
    expected = brute_components(prints, found["doc_id"].tolist(), 3)
    assert found["component_id"].tolist() == [expected[i] for i in found["doc_id"]]
    assert found["component_id"].nunique() < len(found)


@pytest.mark.parametrize("at_once", [20, 1 << 19])
def test_trie_join_finds_every_link_of_a_crowded_bucket(at_once):
    rng = np.random.default_rng(4)
    centre = int(rng.integers(1 << 62))
    prints = {centre}
    while len(prints) < 400:
        near = rng.choice(sorted(prints))
        prints.add(int(near) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    prints |= {int(x) for x in rng.integers(1 << 62, size=200)}
    ordered = sorted(prints)
    label = simhash.trie_components(np.array(ordered, np.uint64), np.array([0]), 3, at_once)
    expected = brute_components(ordered, range(len(ordered)), 3)
    assert label.tolist() == [expected[i] for i in range(len(ordered))]


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "node long, lead long")).collect())
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
    assert connected_components(spark.createDataFrame([], "node long, lead long")).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.one_of_each_group(docs)
    assert kept.schema == docs.schema
    assert sorted(kept.toPandas()["doc_id"].dropna()) == [1, 3, 4, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_later_copies_of_a_passage_are_cut(spark):
    rng = random.Random(5)

    def passage(sentences):
        return " ".join(" ".join(words(rng, rng.randint(6, 14))).capitalize() + "." for _ in range(sentences))

    shared, endless = passage(6), " ".join(words(rng, 90))
    own = [passage(8) for _ in range(5)]
    texts = [own[0], f"{own[1]}\n{shared}\n{passage(3)}", f"{own[2]} {shared.upper()} {own[3]}", f"A b. {endless}", f"C d. {endless}", own[4]]
    found = rows_of(span_dedup.without_repeated_spans(documents(spark, texts)))
    assert found["text"].tolist()[:2] == texts[:2] and found["text"][5] == texts[5]
    assert found["text"][2] == f"{own[2]} {own[3]}" and found["n_removed"][2] == 6
    assert found["text"][3] == texts[3] and len(found["text"][4].split()) < 30


def test_two_sentences_and_short_lines_that_repeat_are_cut(spark):
    rng = random.Random(8)
    own = [" ".join(" ".join(words(rng, 8)) + "." for _ in range(4)) for _ in range(4)]
    pair = " ".join(" ".join(words(rng, 28)) + "." for _ in range(2))
    lines = "\n".join(" ".join(words(rng, 3)) for _ in range(18))
    found = rows_of(span_dedup.without_repeated_spans(documents(spark, [
        f"{own[0]} {pair} {own[1]}", f"{own[2]} {pair} {own[3]}", f"{own[0][::-1]}\n{lines}\n{own[1][::-1]}", f"{own[2][::-1]}\n{lines}\n{own[3][::-1]}"])))
    assert found["text"].tolist()[1::2] == [f"{own[2]} {own[3]}", f"{own[2][::-1]}\n{own[3][::-1]}"]
    assert found["n_removed"].tolist()[::2] == [0, 0]


def test_every_passage_of_fifty_words_holds_a_whole_run():
    rng = random.Random(9)

    def prose(count, longest):
        found = words(rng, count)
        left = rng.randint(1, longest)
        for i in range(count):
            left -= 1
            if not left:
                found[i], left = found[i] + ".", rng.randint(1, longest)
        return " ".join(found)

    for _ in range(2000):
        passage = prose(50, rng.choice([2, 5, 15, 16, 30, 60, 200]))
        spans = [set(span_dedup.span_hashes(f"{prose(rng.randint(1, 40), 30)} {passage} {prose(rng.randint(1, 40), 30)}", 3, 12)) - {None}
                 for _ in range(2)]
        assert spans[0] & spans[1], passage


def test_sentences_join_to_the_whole_text():
    for text in ("", " ", "\n\nA b! C?\n \nD", "... a. b", "word " * 500, "é. ü? 漢字。 x"):
        assert span_dedup.cut(text, [], 3)[0] == text


def test_span_dedup_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = span_dedup.without_repeated_spans(docs)
    assert found.count() == docs.count()
    assert span_dedup.without_repeated_spans(docs.limit(0)).count() == 0
