"""Substring deduplication over sliding runs of sentences.

From every sentence on, the shortest run that is long enough is hashed. Over all documents, the
first occurrence of a run (by document id, then position) stays, and each sentence that a later
occurrence covers is cut from its text. A long sentence is divided at words chosen by their own hash
and their neighbours', so copies are divided at the same places wherever they stand.

Every repeated passage of 50 words holds a whole run: at either end at most 15 words belong to a
sentence or part that goes on outside, and the 20 or more between them are a run or hold one.

First occurrences come from partial minima and are stored, so that Spark can split the join that finds
the later ones on a passage that a third of all documents share.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.staging import staged
from courtside.llm.text import words_of
from courtside.sources.tables import read_table

_END = re.compile(r"[.!?…。！？]+[\"'”’)\]]*\s+|\s*\n\s*")
_WORD = re.compile(r"[^ \t\n\r\x0b\f]+[ \t\n\r\x0b\f]*")
#: ASCII punctuation becomes an apostrophe, so that a word of nothing else still counts as one.
_MARKED = bytes(b if b >= 0x80 or chr(b).isalnum() or b in b" \t\n\r\x0b\f" else 0x27 for b in range(256))
#: Words of the longest sentence that stays whole, and of the longest part of a divided one.
LONG_SENTENCE = 15
LONGEST_PART = 8
#: Words from which two sentences are a run; otherwise it takes more.
PAIR_WORDS = 20


def dividing_words(sentence: str) -> list[int]:
    """The words to divide after: of every ``LONGEST_PART`` in a row, the last with the smallest hash."""
    keys = [zlib.crc32(word.strip(b"'")) for word in sentence.lower().encode("utf-8").translate(_MARKED).split()]
    found, best = [], -1
    for last in range(LONGEST_PART - 1, len(keys)):
        if best <= last - LONGEST_PART:
            best = min(range(last, last - LONGEST_PART, -1), key=keys.__getitem__)
        elif keys[last] <= keys[best]:
            best = last
        else:
            continue
        found.append(best)
    return found


def sentences(text: str) -> list[tuple[int, list[bytes], bool]]:
    """The end of each sentence or part in ``text``, its words, and whether it is a whole sentence.

    One without words joins the one before.
    """
    found: list[tuple[int, list[bytes], bool]] = []
    at = 0

    def add(end: int, words: list[bytes], whole: bool) -> None:
        if words or not found:
            found.append((end, words, whole))
        else:
            found[-1] = (end, *found[-1][1:])

    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        words, whole = words_of(text[at:end].encode("utf-8")), True
        if len(words) > LONG_SENTENCE:
            ends = [word.end() for word in _WORD.finditer(text, at, end)]
            if len(ends) > LONG_SENTENCE:
                whole = False
                for place in dividing_words(text[at:end]):
                    add(ends[place], words_of(text[at:ends[place]].encode("utf-8")), whole)
                    at = ends[place]
                words = words_of(text[at:end].encode("utf-8"))
        if end > at:
            add(end, words, whole)
        at = end
    return found


def run_ends(parts: list[tuple[int, list[bytes], bool]], run: int, least_words: int) -> list[int | None]:
    """For each sentence or part the end of the shortest run from it on; None where the text ends before.

    A run has ``run`` whole sentences or more and ``least_words`` words, or any two and ``PAIR_WORDS``.
    """
    sizes = [0, *accumulate([len(words) for _, words, _ in parts])]
    divided = [0, *accumulate([not whole for _, _, whole in parts])]
    many, ends = max(PAIR_WORDS, least_words), []
    for start in range(len(parts)):
        for end in range(start + min(2, run), len(parts) + 1):
            held = sizes[end] - sizes[start]
            if held >= many or held >= least_words and end - start >= run and divided[end] == divided[start]:
                ends.append(end)
                break
        else:
            ends.append(None)
    return ends


def span_hashes(text: str, run: int, least_words: int) -> list[int | None]:
    """A hash for the run that starts at each sentence; None where there is none."""
    parts = sentences(text)
    digests = b"".join([xxhash.xxh64_digest(b" ".join(words)) for _, words, _ in parts])
    return [None if end is None else xxhash.xxh64_intdigest(digests[8 * start:8 * end]) - (1 << 63)
            for start, end in enumerate(run_ends(parts, run, least_words))]


def _hash_spans(run: int, least_words: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [span_hashes(text.as_py() or "", run, least_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("content"), pa.array(spans, pa.list_(pa.int64()))],
                                             names=["id", "content", "spans"])
    return hashes


def cut(text: str, starts: list[int], run: int, least_words: int = 12) -> tuple[str, int, int]:
    """``text`` without the sentences that the runs cover; sentences in all, and cut."""
    parts = sentences(text)
    ends = run_ends(parts, run, least_words) if len(starts) else []
    gone = {i for start in starts for i in range(start, ends[start])}
    begins = [0, *(end for end, *_ in parts)]
    return "".join([text[begins[i]:begins[i + 1]] for i in range(len(parts)) if i not in gone]), len(parts), len(gone)


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3,
                           least_words: int = 12) -> DataFrame:
    """Each document's text without the sentences that repeat a run met before.

    Returns one row per row of ``docs``: ``id_col``, ``text_col``, ``n_sentences`` and ``n_removed``.
    A run has at least ``run`` whole sentences and ``least_words`` words, or two sentences or parts
    of a long one with 20 words together; ``n_sentences`` and ``n_removed`` count such parts. A text without repeats comes
    back unchanged, a null text as empty. Repeated rows of one id are one document: they keep and
    lose the same sentences. Rows with a null id are left whole. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("content", T.LongType()), T.StructField("spans", T.ArrayType(T.LongType()))])
    hashed = staged(rows.filter("id is not null").mapInArrow(_hash_spans(run, least_words), schema), "sentence-spans")
    spans = hashed.select("id", F.posexplode("spans").alias("at", "span")).filter("span is not null")
    first = spans.groupBy("span").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = (spans.join(staged(first.select("span", "first"), "first-spans"), "span").filter(F.struct("id", "at") != F.col("first"))
             .groupBy("id").agg(F.collect_set("at").alias("starts")))

    @F.pandas_udf("text string, n_sentences long, n_removed long")
    def remaining(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([("", 0, 0) if text is None else cut(text, () if begins is None else begins.tolist(), run, least_words)
                             for text, begins in zip(texts, starts)], columns=["text", "n_sentences", "n_removed"])

    known = hashed.select("id", "content", F.size("spans").alias("n")).dropDuplicates(["id", "content"]).join(later, "id", "left")
    whole = F.col("starts").isNull() & F.col("n").isNotNull()  # nothing to cut, and the sentences are counted
    left = remaining(F.when(~whole, F.col("text")), "starts").alias("left")
    return rows.join(known, ["id", "content"], "left").select("id", "text", "n", whole.alias("whole"), left).select(
        F.col("id").alias(id_col), F.when(F.col("whole"), F.col("text")).otherwise(F.col("left.text")).alias(text_col),
        F.when(F.col("whole"), F.col("n").cast("long")).otherwise(F.col("left.n_sentences")).alias("n_sentences"), "left.n_removed")


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return without_repeated_spans(read_table(spark, root, "documents"))
