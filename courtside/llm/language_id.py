"""Language identification: known words first, then ever shorter character n-grams.

The model holds, per language, the log frequency of words and of character n-grams of marked words
(``<word>``). A word of the model scores by its own frequencies. An unseen word falls back to its
longest n-grams that the model knows. A text's language has the largest sum over all its words.

Only the fit reads a sample: about ``docs_per_language`` labelled texts of each language, whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.staging import staged
from courtside.llm.text import text_pieces
from courtside.sources.tables import read_table

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5


def grams(word: str, length: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


class BackoffModel:
    """Log frequencies by language: one row of ``table`` for each known word and n-gram."""

    def __init__(self, languages: list[str], words: dict[str, int], grams: dict[str, int], table: np.ndarray):
        self.languages, self.words, self.grams, self.table = languages, words, grams, table

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> BackoffModel:
        """From rows (lang, kind, term, n); kind 0 is a word, above 0 an n-gram's length."""
        languages, rows = sorted(counts["lang"].unique()), []
        terms: tuple[dict[str, int], dict[str, int]] = ({}, {})
        for kind, part in counts.groupby("kind"):
            wide = part.pivot_table(index="term", columns="lang", values="n", aggfunc="sum", fill_value=0)
            seen = wide.reindex(columns=languages, fill_value=0).to_numpy(float)
            terms[kind > 0].update(zip(wide.index, range(sum(map(len, rows)), sum(map(len, rows)) + len(wide))))
            rows.append(np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * len(wide))))
        return cls(languages, *terms, np.concatenate(rows or [np.zeros((0, len(languages)))]).astype(np.float32))

    def terms_of(self, word: str) -> list[int]:
        """The rows that score a word: its own, else those of its longest n-grams that are known."""
        if (row := self.words.get(word)) is not None:
            return [row]
        marked = f"<{word}>"
        for length in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            if known := [row for i in range(len(marked) - length + 1)
                         if (row := self.grams.get(marked[i:i + length])) is not None]:
                return known
        return []


class Scorer(dict):
    """Token between white space -> row of ``table`` with the summed scores of the token's words.

    An unseen token gets the next row, which ``fill`` computes together with those of other new
    tokens; later it is looked up. Row 0 is for tokens without a letter.
    """

    LIMIT = 400_000

    def __init__(self, model: BackoffModel):
        self.clear()
        self.model, self.table = model, np.zeros((1, len(model.languages)), np.float32)
        self.new: list[tuple[int, list[int]]] = []
        self.used = 1

    def __missing__(self, token: str) -> int:
        words = [word for word in _LETTERS.findall(token) if word.isalpha() or any(map(str.isalpha, word))]
        if not words:
            return self.setdefault(token, 0)
        self.new += [(self.used, terms) for word in words if (terms := self.model.terms_of(word))]
        self.used += 1
        return self.setdefault(token, self.used - 1)

    def fill(self) -> None:
        """Per word the mean log frequency of its terms, less the largest; words of a token add up."""
        more = max(0, self.used - len(self.table))
        self.table = np.concatenate([self.table, np.zeros((more and more + len(self.table), self.table.shape[1]), np.float32)])
        if self.new:
            rows, terms = zip(*self.new)
            sizes = np.fromiter(map(len, terms), np.int64, len(terms))
            found = np.add.reduceat(self.model.table[np.concatenate(terms)], np.cumsum(sizes) - sizes) / sizes[:, None]
            np.add.at(self.table, np.array(rows), found - found.max(axis=1, keepdims=True))
        self.new = []

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        return [result for at in range(0, len(texts), 200) for result in self._identify(texts[at:at + 200])]

    def _identify(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        if len(self) > self.LIMIT:
            self.__init__(self.model)
        met = []
        for text in texts:
            pieces = []
            for piece in text_pieces(text or ""):
                tokens = piece.lower().split()
                pieces.append(np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens)))
            met.append(np.concatenate(pieces or [np.zeros(0, np.int32)]))
        self.fill()
        for rows in met:
            if not self.model.languages or not rows.any():
                yield UNDETERMINED, 0.0
                continue
            total = self.table[rows].sum(axis=0, dtype=np.float64)
            share = np.exp(total - total.max())
            best = int(total.argmax())
            yield self.model.languages[best], float(share[best] / share.sum())


def _rows(counts: dict[str, Counter], kind: int) -> Iterator[pd.DataFrame]:
    for lang, terms in counts.items():
        if terms:
            yield pd.DataFrame({"lang": lang, "kind": kind, "term": list(terms.keys()), "n": list(terms.values())})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each language in one partition of the labelled sample."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for piece in text_pieces(text):
                words.setdefault(lang, Counter()).update(_LETTERS.findall(piece.lower()))
    yield from _rows(words, 0)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of a partition's distinct words: each word counts once, as unseen words would."""
    lengths = range(1, LONGEST_GRAM + 1)
    counts: dict[int, dict[str, Counter]] = {length: {} for length in lengths}
    for batch in batches:
        for lang, word in zip(batch["lang"], batch["term"]):
            for length in lengths:
                counts[length].setdefault(lang, Counter()).update(grams(word, length))
    for length in lengths:
        yield from _rows(counts[length], length)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = 600, max_terms: int = 60_000) -> BackoffModel:
    """Count terms over a bounded sample of labelled texts, chosen evenly by the hash of their ids.

    The ``max_terms`` most frequent words and as many n-grams (each met twice at least) make the
    model. Rows without a text or a language are ignored; without labelled rows the model knows no
    language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(F.col(id_col)).alias("draw")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return BackoffModel([], {}, {}, np.zeros((0, 0), np.float32))
    steps, counted = 1 << 20, "lang string, kind int, term string, n long"
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                              for x in (lang, min(steps, docs_per_language * steps // n + 1))])
    key = ["lang", "kind", "term"]
    words = staged(rows.filter(F.pmod("draw", F.lit(steps)) < limits[F.col("lang")]).select("lang", "text")
                   .mapInPandas(_count_words, counted).groupBy(*key).agg(F.sum("n").alias("n")), "language-words")
    found = words.mapInPandas(_count_grams, counted).groupBy(*key).agg(F.sum("n").alias("n"))
    most = [part.filter("n > 1").orderBy(F.desc("n"), *key).limit(max_terms).toPandas() for part in (words, found)]
    return BackoffModel.from_counts(pd.concat(most))


def identify_language(model: BackoffModel, spark: SparkSession, text: Column) -> Column:
    """A struct ``lang, score`` per text; ``und`` with score 0 for a null text or one without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame(scorer.identify(texts.tolist()), columns=["lang", "score"])

    return identify(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_model(docs: DataFrame) -> BackoffModel:
    """The model of all labelled documents that are not held out."""
    return fit_language_model(docs.filter(~held_out() & F.col("doc_id").isNotNull()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, root, "documents")
    found = identify_language(learned_model(docs), spark, F.col("text"))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def documents_with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told; texts that are null or hold no letter go.

    Without any language label to learn from, every text with a letter stays. Repeated rows stay or go
    together, and other columns are kept as they are.
    """
    model = learned_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(model, docs.sparkSession, F.col("text"))
    return docs.filter(found["lang"] != UNDETERMINED)
