"""Page text, URL verdicts, benchmark passages and packed sequences."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from corpus import documents, odd_documents, rows_of, words
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from courtside.llm import decontamination, html_text, packing, url_filter

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header>Site name</header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><div class="cookie-notice">We use cookies</div>
<%s><h1>Rain &amp; wind</h1><p>The <b>first</b>   paragraph is long enough<br>to be text.<p>Short.</p><form><input>Search</form>
<p>The last paragraph of the page is long again, as it should be.</p></%s>
<div id="comments"><p>A reader's comment that is as long as any paragraph of the page.</p></div><footer>&copy; me</footer></body></html>"""


def test_article_text_of_pages(spark):
    article = "Rain & wind The first paragraph is long enough to be text. Short. The last paragraph of the page is long again, as it should be."
    pages = [PAGE % (tag, tag.split()[0]) for tag in ("article", "main", 'div class="post"')]
    pages += [None, "", "<nav>menu</nav>", "plain &lt; text", "<div>" * 5000 + "deep", "<p" * 1000, "<script>never closed " * 3]
    found = rows_of(documents(spark, pages).select("doc_id", html_text.extract_text(F.col("text")).alias("found")))["found"].tolist()
    assert found[:7] == [article] * 3 + ["", "", "", "plain < text"] and found[7] == "deep"


def test_reader_comments_go_and_short_paragraphs_stay():
    long = "This paragraph is as long as any other one of the page, and then a little longer."
    comments = "".join(f'<article class="comment" id="c{i}"><p>Number {i} of the comments. {long}</p></article>' for i in range(3))
    assert html_text.main_text(f"<article class='post'><p>{long}</p><p>No.</p></article>{comments}") == f"{long} No."
    assert html_text.main_text(f"<article><p>{long}</p>{comments}<p>End.</p></article>") == f"{long} End."
    plain = "".join(f"<div>{text}</div>" for text in (long, "No.", long, "Maybe.", "Or so.", long))
    assert html_text.main_text(f"<body><div class='menu'><a>One</a></div><div>{plain}</div><footer>Me</footer></body>") == \
        f"{long} No. {long} Maybe. Or so. {long}"
    own = f"<article><p>{long}</p><div class='related-work'>Others did it.</div><div class='related-posts'>Read on</div><p>{long}</p></article>"
    assert html_text.main_text(own) == f"{long} Others did it. {long}"


def test_links_from_allowed_hosts_do_not_unblock_a_blocked_one(spark):
    for count in (5, 500):
        rows = [(f"http://evil.net/{'es' if i < 90 else 'other'}/{i}", "") for i in range(100)]
        rows += [(f"http://good{i}.com/", '<a href="http://evil.net/other/1"><a href="http://fine.org/">') for i in range(count)]
        rows += [("http://fine.org/", '<a href="http://evil.net/es/1">' + "<a href='http://good1.com/'>" * 3)]
        pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
        found = url_filter.judge_urls(pages).filter("rule is null").select("host", "verdict").distinct().collect()
        assert {tuple(r) for r in found} == {("evil.net", "block"), ("fine.org", "allow")}


def test_url_verdicts_by_rule_and_by_links(spark):
    rows = [(1, "https://good.com/a", '<a href="http://x.org/">'), (2, "http://x.org/p", None), (3, "http://evil.net/es/1", ""),
            (4, "http://fan.org/p", '<a href="http://EVIL.net/es/1"> <a href=//evil.net>'), (5, None, None), (6, "nourl", ""),
            (7, "HTTP://WWW.Example.com/en/x?a/b", ""), (8, "http://a.example.com/en/#x", ""), (9, "http://com", ""), (9, "http://com", "")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [tuple(r)[1:] for r in found.collect()] == [
        ("good.com", "/a", "com/", "allow"), ("x.org", "/p", None, "allow"), ("evil.net", "/es/1", "net/es/", "block"),
        ("fan.org", "/p", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("com", "", None, "allow"), ("com", "", None, "allow")]
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_standing_matches_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    weight = rng.integers(0, 3, (12, 12)) + np.eye(12, dtype=int)
    seeds = rng.random((12, 2)).round(2)
    links = [(f"h{i}", f"h{j}", int(weight[i, j])) for i in range(12) for j in range(12) if weight[i, j]]
    found = rows_of(url_filter.host_standing(spark.createDataFrame([(f"h{i}", *map(float, s)) for i, s in enumerate(seeds)], "host string, trust double, distrust double"),
                                             spark.createDataFrame(links, "source string, target string, n long"), precision=1e-6), "host").set_index("host")
    shares = weight / weight.sum(axis=1, keepdims=True)
    trust, distrust = np.linalg.solve(np.eye(12) - 0.85 * shares.T, 0.15 * seeds[:, 0]), seeds[:, 1]
    for _ in range(200):
        distrust = np.maximum(seeds[:, 1], 0.15 * seeds[:, 1] + 0.85 * shares @ distrust)
    for name, expected in (("trust", trust), ("distrust", distrust)):
        assert np.allclose([found[name][f"h{i}"] for i in range(12)], expected, atol=1e-4)


def test_many_hosts_that_link_to_a_blocked_one_are_all_blocked(spark):
    link, elsewhere = '<a href="http://evil.net/es/1">', '<a href="http://elsewhere.org/">'
    rows = [(f"http://evil.net/{'es' if i < 90 else 'other'}/{i}", elsewhere * 20) for i in range(100)]
    rows += [(f"http://fan{i}.org/{page}", link) for i in range(5) for page in range(50)]
    rows += [(f"http://one-page{i}.org/", link * 50) for i in range(5)]
    rows += [("http://news.org/", link + elsewhere * 50), ("http://quiet.org/", None)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = url_filter.judge_urls(pages).select("host", "verdict").distinct().collect()
    assert {tuple(r) for r in found} == {("evil.net", "block"), ("news.org", "allow"), ("quiet.org", "allow"),
                                         *((f"{name}{i}.org", "block") for name in ("fan", "one-page") for i in range(5))}


def brute_alignment(item, passage):
    """Best score of a local alignment: two for a match, minus one for anything else."""
    score = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            score[i, j] = max(0, score[i - 1, j - 1] + (2 if a == b else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
    return score.max()


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, passage = rng.integers(1, 5, 12), rng.integers(1, 5, 20)
        matched, start, end = decontamination.align(item, passage)
        assert brute_alignment(item, passage[start:end]) == brute_alignment(item, passage)
        assert 0 < matched <= min(len(item), end - start)


def test_copies_and_edited_copies_of_test_items_are_found(spark):
    rng = random.Random(3)
    items = [words(rng, 30) for _ in range(20)]
    items[1] = items[0][:15] + items[1][15:]
    texts, expected = [None, ""], set()
    for number, item in enumerate(items * 3):
        copy = list(item)
        for _ in range(number // 20 * 2):  # none, two and four replaced words
            copy[rng.randrange(30)] = "edited"
        texts.append(" ".join([*words(rng, 50), *copy, *words(rng, 50)]).upper())
        expected.add((number + 2, number % 20))
    texts += [" ".join(words(rng, 200)), " ".join(items[5][:15])]
    benchmark = spark.createDataFrame([(i, ", ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, "of")], "item_id long, text string")
    docs = documents(spark, texts)
    for block_chars in (20_000_000, 1500):
        found = decontamination.contaminated_passages(docs, benchmark, block_chars=block_chars).toPandas()
        assert set(zip(found["doc_id"], found["item_id"])) == expected
    assert decontamination.without_benchmark(docs, benchmark).count() == 4
    assert decontamination.without_benchmark(odd_documents(spark), benchmark.limit(0)).count() == 8


def test_rows_without_an_id_or_under_one_are_decided_one_by_one(spark):
    rng = random.Random(11)
    item = " ".join(words(rng, 20))
    clean = [" ".join(words(rng, 60)) for _ in range(4)]
    rows = [(None, clean[0]), (None, item), (None, clean[1]), (5, clean[2]), (5, f"{clean[3]} {item}"), (5, clean[3]), (None, None), (6, clean[2]), (6, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(str, kept.toPandas()["text"])) == sorted([*clean, "None", clean[2], clean[2]])


def test_copies_with_evenly_spaced_edits_are_found_beside_a_verbatim_one(spark):
    rng = random.Random(7)
    item = words(rng, 42)
    edited = [[word if i % every else "edited" for i, word in enumerate(item)] for every in (6, 7, 8)]
    texts = [" ".join([*words(rng, 30), *copy, *words(rng, 30)]) for copy in edited]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for docs in (texts, [*texts, " ".join(item)]):
        found = rows_of(decontamination.contaminated_passages(documents(spark, docs), benchmark))
        assert found["doc_id"].tolist() == list(range(len(docs)))
        assert np.allclose(found["similarity"][:3], [35 / 42, 36 / 42, 36 / 42])


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer_file():
    rng = random.Random(4)
    parts = ["a", " ", "\n", "b", "'s", "9", "é", "  ", "<|endoftext|>", "\t", "!", "😀", " ", "\x1c", "word"]
    texts = ["", " ", "x \ny", "a "] + ["".join(rng.choices(parts, k=50)) for _ in range(500)]
    expected = [e.ids for e in tokenizer().encode_batch(texts, add_special_tokens=False)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    assert [packing.token_ids(content, text).tolist() for text in texts] == expected


def test_a_task_looks_up_its_tokenizer_once_for_all_texts(spark, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content, lookups, encoding = file.read(), [], packing.encoding
    monkeypatch.setattr(packing, "encoding", lambda key: lookups.append(key) or encoding(key))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = pa.RecordBatch.from_pydict({"id": list(range(300)), "text": ["a word"] * 300})
    schema = to_arrow_schema(StructType.fromDDL("id long, " + packing._TOKENS))
    found = list(packing._tokenise(SimpleNamespace(value=content), 1024, schema)(iter([texts])))
    assert sum(batch.num_rows for batch in found) == 301 and len(lookups) < 5


def test_index_without_used_texts_scores_the_others_alike():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 50, 30).astype(np.uint32) for _ in range(20)]
    index, unused = packing.ShardIndex(texts, rng.random(50), 30.0), rng.random(20) < 0.5
    fewer = index.only(unused)
    assert len(fewer.text) < len(index.text)
    assert (fewer.scores(texts[0]) == np.where(unused, index.scores(texts[0]), 0)).all()


def test_sequences_hold_every_document_once_and_are_full(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.choice([0, 3, 40, 200, 900]))) for _ in range(120)] + [None]
    found = packing.packed_sequences(documents(spark, texts), window=256, shard_docs=50).toPandas()
    found["length"] = found["ids"].map(len) // 4
    expected = [[*e.ids, packing.END] for e in tokenizer().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for i, pieces in found.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == expected[i]
        assert pieces["doc_tokens"].eq(len(expected[i])).all() and pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
    assert found["doc_id"].nunique() == len(texts)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    sizes = found.groupby("sequence_id")["length"].sum()
    partitions = (found["sequence_id"][found["sequence_id"] % 2 == 1] // (1 << 33)).nunique()
    assert sizes.max() == 256 and (sizes < 256).sum() <= 3 + partitions


def test_texts_that_share_rare_words_share_a_window(spark):
    rng = random.Random(13)
    topics = [words(rng, 12, "qxzjkvw") for _ in range(40)]
    texts = [" ".join(rng.sample(topic * 4 + ["the", "and", "of"] * 4, 60)) for topic in topics for _ in range(4)]
    found = packing.packed_sequences(documents(spark, texts).repartition(5), shard_docs=16).toPandas()
    together = found.assign(topic=found["doc_id"] // 4).groupby("sequence_id")["topic"].agg(lambda t: t.value_counts().iloc[0] / len(t))
    alone = found.assign(topic=found["doc_id"].sample(frac=1, random_state=1).to_numpy() // 4).groupby("sequence_id")["topic"].agg(lambda t: t.value_counts().iloc[0] / len(t))
    assert together.mean() > 1.5 * alone.mean()


def test_a_window_takes_the_nearest_texts_first():
    texts = [np.array(t, np.uint32) for t in ([1, 2, 3, 4], [9, 8, 7, 6], [1, 2, 3, 5], [9, 8, 7, 5])]
    index = packing.ShardIndex(texts, np.ones(10), 4.0)
    assert [[piece[0] for piece in window] for window in packing.fill_windows(texts, index, 8)] == [[0, 2], [1, 3]]


def test_packing_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert packing.packed_sequences(docs).filter("start = 0").count() == docs.count()
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def brute_matches(item, text, least=0.8):
    """Whether any passage around an intact run of five words aligns with enough of the item."""
    grams = {tuple(item[i:i + 5]) for i in range(len(item) - 4)}
    slack = len(item) + len(item) // 2 + 1
    return any(tuple(text[at:at + 5]) in grams
               and decontamination.align(np.array(item), np.array(text[max(0, at - slack):at + slack]))[0] >= least * len(item)
               for at in range(len(text) - 4))


def test_items_that_share_a_phrase_are_told_apart_by_their_rare_words():
    rng = random.Random(5)
    phrase = "which of the following is the best answer to this".split()
    items = [phrase + words(rng, rng.randint(4, 25), "abcd") for _ in range(150)]
    texts = []
    for item in items[:40]:
        copy = [word if rng.random() > 0.12 else "edited" for word in item]
        texts.append([*words(rng, 30), *phrase, *words(rng, 20, "abcd"), *copy, *words(rng, 30)])
    texts.append([*words(rng, 9000), *items[7], *words(rng, 9000), *phrase])
    block = decontamination.Block([(i, " ".join(item)) for i, item in enumerate(items)], 5, 0.8)
    found = {(t, match[0]) for t, text in enumerate(texts) for match in block.matches(block.vocabulary.numbers(" ".join(text).encode()))}
    code = {word: i for i, word in enumerate({word for row in items + texts for word in row})}
    coded = [[code[word] for word in text] for text in texts[:40]]
    expected = {(t, i) for t, text in enumerate(coded) for i, item in enumerate(items) if brute_matches([code[w] for w in item], text)}
    assert {pair for pair in found if pair[0] < 40} == expected and len(expected) > 20
    assert {item for text, item in found if text == 40} == {7}


def test_items_under_five_words_are_found_whole_but_remove_no_document(spark):
    benchmark = spark.createDataFrame([(1, "Lake Baikal?"), (2, "baikal"), (3, "the deepest lake of all"), (4, "--")], "item_id long, text string")
    docs = documents(spark, ["At lake, Baikal", "Baikal lake", "lake", "It is the deepest lake of all.", None])
    found = decontamination.contaminated_passages(docs, benchmark).select("doc_id", "item_id", "similarity", "start_word", "end_word")
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1.0, 1, 3), (0, 2, 1.0, 2, 3), (1, 2, 1.0, 0, 1), (3, 3, 1.0, 2, 7)]
    assert sorted(row.doc_id for row in decontamination.without_benchmark(docs, benchmark).collect()) == [0, 1, 2, 4]
