"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

Test items are taken in blocks of bounded size, each against all documents. An n-gram seeds an item
where the text also holds one of the item's rarest words: of the rarest fifth and one more, a copy
with four fifths of the words must hold one. So a phrase that thousands of items share brings up
only the few that may be there, and one intact n-gram is enough to find an edited copy. The item is
then aligned, word by word, with the passage around the seed; replaced, missing and additional
words lower the similarity but do not break the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.staging import staged
from courtside.llm.text import byte_pieces, utf8_column, words_of
from courtside.sources.tables import read_table


class Vocabulary(dict):
    """Word -> number from 1 on; other words are 0."""

    def __missing__(self, word: bytes) -> int:
        return 0

    def numbers(self, text: bytes) -> np.ndarray:
        pieces = [words_of(piece) for piece in (byte_pieces(text) if len(text) > 1 << 20 else [text])]
        return np.concatenate([np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in pieces]
                              or [np.zeros(0, np.int32)])


def gram_codes(numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the n-grams that hold known words only, and a 64-bit code of each."""
    count = len(numbers) - length + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known = np.append(0, np.cumsum(numbers > 0))
    at = np.flatnonzero(known[length:] - known[:-length] == length)
    codes = np.zeros(len(at), np.uint64)
    for i in range(length):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + numbers[at + i].astype(np.uint64)
        codes ^= codes >> np.uint64(29)
    return at, codes


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: (words matched, first and last+1 position in the passage).

    A match adds two points, a replaced, missing or additional word takes one.
    """
    size = len(passage)
    places = np.arange(size)
    score, matched, start = np.zeros(size, np.int64), np.zeros(size, np.int64), places + 1
    best, found = 0, (0, 0, 0)
    for word in item:
        same = passage == word
        through = np.append(0, score[:-1]) + np.where(same, 2, -1)
        down = score - 1 > through
        matched = np.where(down, matched, np.append(0, matched[:-1]) + same)
        start = np.where(down, start, np.append(0, start[:-1]))
        score = np.where(down, score - 1, through)
        empty = score <= 0
        score[empty], matched[empty], start[empty] = 0, 0, places[empty] + 1
        ahead = np.maximum.accumulate(score + places)  # words of the passage that the item lacks
        source = np.maximum.accumulate(np.where(score + places == ahead, places, 0))
        score, matched, start = ahead - places, matched[source], start[source]
        top = int(score.argmax())
        if score[top] > best:
            best, found = int(score[top]), (int(matched[top]), int(start[top]), top + 1)
    return found


def run_places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other; each is given by its first place and length."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class WordLists:
    """Word lists of many items, one after the other."""

    def __init__(self, lists: list[np.ndarray]):
        self.words = np.concatenate([np.zeros(0, np.int32), *lists])
        self.count = np.array([len(words) for words in lists], np.int64)
        self.first = np.cumsum(self.count) - self.count

    def held(self, items: np.ndarray, present: np.ndarray) -> np.ndarray:
        """How many words of each of these items, none of them empty, are marked as present."""
        count = self.count[items]
        words = self.words[run_places(self.first[items], count)]
        return np.add.reduceat(present[words].astype(np.int64), np.cumsum(count) - count) if len(items) else count


class Block:
    """A block of test items as numbered words, with an index of their n-grams and the rarest words of each."""

    def __init__(self, items: list[tuple[object, str]], gram_words: int, least: float):
        self.gram_words, self.vocabulary = gram_words, Vocabulary()
        self.ids, self.items = [i for i, _ in items], []
        for _, text in items:
            for word in (words := words_of(text.encode("utf-8"))):
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
            self.items.append(np.array([self.vocabulary[w] for w in words], np.int32))
        sizes = np.array([len(item) for item in self.items], np.int64)
        self.needed = np.where(sizes < gram_words, sizes, np.ceil(least * sizes)).astype(np.int64)
        self.reach = 2 * int(sizes.max(initial=gram_words))
        self.index = {n: self.gram_index(n) for n in sorted({min(len(item), gram_words) for item in self.items} - {0})}
        frequency = np.zeros(len(self.vocabulary) + 1, np.int64)
        for item in self.items:
            frequency[np.unique(item)] += 1
        self.rarest = WordLists([item[np.argsort(frequency[item], kind="stable")[:len(item) - needed + 1]]
                                 for item, needed in zip(self.items, self.needed.tolist())])
        self.words = WordLists(self.items)
        self.present = np.zeros(len(self.vocabulary) + 1, bool)

    def gram_index(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct n-grams of the items that are sought by this length: codes, where each one's items begin, items."""
        codes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number, item in enumerate(self.items):
            if min(len(item), self.gram_words) == length:
                codes.append(np.unique(gram_codes(item, length)[1]))
                items.append(np.full(len(codes[-1]), number))
        codes, items = np.concatenate(codes), np.concatenate(items)
        order = np.argsort(codes, kind="stable")
        distinct, first = np.unique(codes[order], return_index=True)
        return distinct, np.append(first, len(codes)), items[order]

    def seeded(self, codes: np.ndarray, numbers: np.ndarray, length: int) -> np.ndarray:
        """Items that share an n-gram with the text and have one of their rarest words, and enough others, in it."""
        distinct, first, items = self.index[length]
        place = np.searchsorted(distinct, codes)
        met = np.unique(place[distinct[np.minimum(place, len(distinct) - 1)] == codes])
        if not len(met):
            return met
        found = np.unique(items[run_places(first[met], first[met + 1] - first[met])])
        self.present[numbers] = True
        self.present[0] = False
        found = found[self.rarest.held(found, self.present) > 0]
        found = found[self.words.held(found, self.present) >= self.needed[found]]
        self.present[numbers] = False
        return found

    def shared_words(self, item: np.ndarray, passage: np.ndarray) -> int:
        """How many of the item's words the passage holds: no alignment matches more."""
        self.present[passage] = True
        self.present[0] = False
        count = np.count_nonzero(self.present[item])
        self.present[passage] = False
        return count

    def best_copy(self, item: np.ndarray, needed: int, begins: list[int], numbers: np.ndarray) -> tuple[int, int, int]:
        """The best alignment of an item that may begin at these places: words matched, first and last+1 word."""
        best, passages, slack = (0, 0, 0), [], len(item) // 2 + 1
        for place in begins:  # seeds of one copy lie on nearby diagonals
            if passages and place - passages[-1][1] <= slack:
                passages[-1][1] = place
            else:
                passages.append([place, place])
        for first, last in passages:
            low = max(0, first - slack)
            passage = numbers[low:last + len(item) + slack]
            if self.shared_words(item, passage) < needed:
                continue
            matched, start, end = align(item, passage)
            if matched > best[0]:
                best = matched, low + start, low + end
            if matched == len(item):
                break
        return best

    def matches(self, numbers: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first and last+1 word) for each item that the text holds.

        A long text is searched in windows, which overlap by more than a copy's length.
        """
        best: dict[int, tuple[int, int, int]] = {}
        size = max(4096, 4 * self.reach)
        for low in range(0, max(1, len(numbers) - self.reach), size - self.reach):
            window = numbers[low:low + size]
            for length in self.index:
                at, codes = gram_codes(window, length)
                found = self.seeded(codes, window, length)
                order = np.argsort(codes, kind="stable") if len(found) else None
                for number in found.tolist():
                    item, needed = self.items[number], self.needed[number]
                    offset, sought = gram_codes(item, length)
                    first = np.searchsorted(codes, sought, "left", order)
                    count = np.searchsorted(codes, sought, "right", order) - first
                    begins = np.unique(at[order[run_places(first, count)]] - np.repeat(offset, count)).tolist()
                    matched, start, end = self.best_copy(item, needed, begins, window)
                    if matched >= needed and matched > best.get(number, (0,))[0]:
                        best[number] = matched, low + start, low + end
        for number, (matched, start, end) in best.items():
            yield number, matched / len(self.items[number]), start, end


def _find_items(shared, item_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            rows = [(i, *match) for i, text in enumerate(utf8_column(batch, "text"))
                    for match in block.matches(block.vocabulary.numbers(text))]
            docs, items, shares, starts, ends = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(docs, pa.int64())), pa.array([block.ids[i] for i in items], item_type),
                 pa.array(shares, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                names=["id", "item", "similarity", "start_word", "end_word"])
    return run


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text", gram_words: int = 5,
                          least_similarity: float = 0.8, block_chars: int = 20_000_000, least_words: int = 1) -> DataFrame:
    """Test items found in documents: one row per document and item.

    Columns: ``id_col``, ``item_col``, ``similarity`` (share of the item's words that align),
    ``start_word`` and ``end_word`` (the passage, in words of the document). Case and ASCII
    punctuation do not count. Null texts count as empty. Items of fewer than ``gram_words`` words are
    found where they stand whole, and those of fewer than ``least_words`` are not sought. Repeated rows give repeated results, and other columns are ignored. Each block
    of about ``block_chars`` characters of items takes one pass over the documents. A copy without
    ``gram_words`` intact words in a row is not found.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).filter("text is not null")
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars
    result = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("item", items.schema["item"].dataType),
                           *T._parse_datatype_string("similarity double, start_word long, end_word long").fields])
    found = []
    for number in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number) if blocks > 1 else items
        table = part.toArrow()
        sought = [(item, text) for item, text in zip(table.column("item").to_pylist(), table.column("text").to_pylist())
                  if len(words_of(text.encode("utf-8"))) >= least_words]
        block = Block(sought, gram_words, least_similarity)
        find = _find_items(spark.sparkContext.broadcast(block), table.schema.field("item").type)
        found.append(staged(rows.mapInArrow(find, result), "contaminated"))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything.withColumnsRenamed({"id": id_col, "item": item_col})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no test item of ``least_words`` words or more, columns as they are.

    Shorter items, such as a single name, stand in many clean documents and remove none. A row is known by its id and text. So rows that share an id, or have none, are decided one by one.
    """
    key = "key of the row"
    keyed = docs.withColumn(key, F.concat_ws("=", F.xxhash64(text_col).cast("string"), F.col(id_col).cast("string")))
    found = contaminated_passages(keyed.select(key, text_col), benchmark, key, text_col, least_words=least_words).select(key).distinct()
    return keyed.join(found, key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Items of the whole ``benchmark`` table in the whole ``documents`` table."""
    return contaminated_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
