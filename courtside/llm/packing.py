"""Packing of tokenised documents into training sequences by lexical retrieval.

A document's whole windows are sequences of their own. What is left over at its end is packed: the
leftovers lie in shards, each with an inverted index scored by BM25. A seed's nearest unused
neighbours fill its window; the one that no longer fits is cut, and its rest is the next seed. Only
the last sequence of a shard can need padding.

Leftovers are sorted by their highest token ids, which stand for rare pieces of words, and each shard is
a run of them. So texts that share rare words mostly share a shard, and no word is too common for one.

Term frequencies over all documents come out of the same pass that tokenises them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from copy import copy
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.staging import staged
from courtside.sources.tables import read_table

END = 0
#: How byte-level tokenizers divide a text before they merge bytes. All words are in one group without
#: lookahead, which is matched in a single pass; only runs of white space take the slower way.
WORDS = r"""(?:'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+))|\s+(?!\S)|\s+"""
K1, B = 1.2, 0.75


@lru_cache(maxsize=1)
def encoding(tokenizer_json: str):
    """The tokenizer file's byte pair encoding, kept for all tasks of a Python worker.

    ``tiktoken`` gives the same ids as the library the file is from, several times as fast. It ranks
    merges by the ids of what they make, so a file that orders them otherwise is refused.
    """
    import tiktoken

    model, special = json.loads(tokenizer_json), {}
    for token in model["added_tokens"]:
        special[token["content"]] = token["id"]
    vocabulary = model["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    # a vocabulary spells printable bytes as themselves, and the others from code point 256 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """The function from texts to ids. Get it once for many texts: each call compares whole tokenizer files."""
    return partial(encoding(tokenizer_json).encode_to_numpy, allowed_special="all")


def token_ids(tokenizer_json: str, text: str) -> np.ndarray:
    return encoder(tokenizer_json)(text)


_TOKENS = "doc_tokens long, windows array<struct<sequence_id: long, ids: binary>>, rest binary, place long, terms array<int>, counts array<long>"


def _tokenise(tokenizer_json, window: int, schema: pa.Schema):
    """One row per document, and last a row with the documents that each term occurs in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        encode = encoder(tokenizer_json.value)
        frequency = np.zeros(encoding(tokenizer_json.value).n_vocab, np.int64)
        slots = np.zeros(len(frequency), np.int64)

        def distinct(ids: np.ndarray) -> np.ndarray:
            """Each id once, where it comes last: every id notes its place, and the last note stays."""
            places = np.arange(len(ids))
            slots[ids] = places
            return ids[slots[ids] == places]

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for text in part.column("text"):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(END))
                    frequency[distinct(ids)] += 1
                    whole = len(ids) // window
                    place = 0
                    for term in np.sort(distinct(ids[whole * window:]))[:-4:-1].tolist():
                        place = place << 21 | term
                    rows.append((len(ids), [{"sequence_id": 2 * (number + i), "ids": ids[i * window:(i + 1) * window].tobytes()}
                                            for i in range(whole)], ids[whole * window:].tobytes(), place, None, None))
                    number += whole
                yield pa.RecordBatch.from_arrays([part.column("id"), *[pa.array(c, t) for c, t in zip(zip(*rows), schema.types[1:])]],
                                                 schema=schema)
        met = np.flatnonzero(frequency)
        last = [[None], [None], [None], [None], [None], [met.tolist()], [frequency[met].tolist()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(last, schema.types)], schema=schema)
    return run


class ShardIndex:
    """Inverted index of a shard's leftovers: for each term the texts that hold it, with BM25 weights."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.count = len(texts)
        lengths = np.array([len(t) for t in texts])
        entry = np.concatenate(texts).astype(np.int64) * self.count + np.repeat(np.arange(self.count), lengths)
        entry, times = np.unique(entry, return_counts=True)
        term, self.text = np.divmod(entry, self.count)
        self.weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.text] / mean_length))
        self.first = np.searchsorted(term, np.arange(len(rarity) + 1))

    def scores(self, query: np.ndarray) -> np.ndarray:
        terms = np.unique(query)
        sizes = self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(sizes)
        entries = np.repeat(self.first[terms] - ends + sizes, sizes) + np.arange(ends[-1])
        return np.bincount(self.text[entries], self.weight[entries], self.count)

    def only(self, unused: np.ndarray) -> ShardIndex:
        """The same index without the entries of used texts."""
        rest, kept = copy(self), unused[self.text]
        rest.first = np.append(0, np.cumsum(kept))[self.first]
        rest.text, rest.weight = self.text[kept], self.weight[kept]
        return rest


def fill_windows(texts: list[np.ndarray], index: ShardIndex, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (text, from, to). Every text is used up; all sequences but the last are full."""
    unused, seed, begin, indexed = np.ones(len(texts), bool), 0, 0, len(texts)
    while True:
        unused[seed] = False
        if (left := np.count_nonzero(unused)) < 0.85 * indexed:
            index, indexed = index.only(unused), left
        pieces, free = [(seed, begin, len(texts[seed]))], window - len(texts[seed]) + begin
        scores = np.where(unused, index.scores(texts[seed][begin:]), -1.0)
        begin = 0
        while free and (scores[best := int(scores.argmax())]) >= 0:
            taken = min(free, len(texts[best]))
            pieces.append((best, 0, taken))
            free -= taken
            scores[best], unused[best] = -1.0, False
            if taken < len(texts[best]):
                seed, begin = best, taken
        yield pieces
        if not begin:
            if not unused.any():
                return
            seed = int(unused.argmax())


def _pack(shared, window: int, shard_docs: int, schema: pa.Schema):
    """Pack sorted leftovers, ``shard_docs`` at a time."""
    def pack(shard: pa.Table, first: int) -> pa.Table:
        rarity, mean_length = shared.value
        texts = [np.frombuffer(rest, np.uint32) for rest in shard.column("rest").to_pylist()]
        before = [tokens - len(text) for tokens, text in zip(shard.column("doc_tokens").to_pylist(), texts)]
        rows: list[tuple] = []
        for number, pieces in enumerate(fill_windows(texts, ShardIndex(texts, rarity, mean_length), window)):
            offset = 0
            for text, begin, end in pieces:
                rows.append((text, before[text] + begin, 2 * (first + number) + 1, offset, texts[text][begin:end].tobytes()))
                offset += end - begin
        taken, *columns = zip(*rows)
        taken = pa.array(taken, pa.int64())
        return pa.Table.from_arrays([shard.column("id").take(taken), shard.column("doc_tokens").take(taken),
                                     *[pa.array(c, t) for c, t in zip(columns, schema.types[2:])]], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, pa.table({})
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([*held.to_batches(), batch])
            while held.num_rows >= shard_docs or batch is None and held.num_rows:
                yield from pack(held.slice(0, shard_docs), first).combine_chunks().to_batches()
                first, held = first + shard_docs, held.slice(shard_docs)
    return run


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     window: int = 1024, shard_docs: int = 1024) -> DataFrame:
    """Every document's token ids, with id 0 after them, in sequences of at most ``window`` ids.

    Returns one row per piece of a document: ``id_col``, ``doc_tokens``, ``start`` (ids of the
    document before it), ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian
    unsigned 32-bit). ``tokenizer_file`` is a byte-level tokenizer, by default the 50k one in
    ``TOKENIZER_DIR``. A null text counts as empty and is id 0 alone. Repeated rows and rows with a
    null id are packed like others; further columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    context = docs.sparkSession.sparkContext
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = context.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    own = T.StructField("id", rows.schema["id"].dataType)
    schema = T.StructType([own, *T._parse_datatype_string(_TOKENS).fields])
    tokens = staged(rows.mapInArrow(_tokenise(tokenizer, window, to_arrow_schema(schema)), schema), "tokens")

    counts = tokens.filter("terms is not null").select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    found = counts.groupBy("t.terms").agg(F.sum("t.counts").alias("n")).collect()  # at most the vocabulary
    texts = tokens.filter("terms is null")
    size = texts.agg(F.count("*").alias("n"), F.avg(F.octet_length("rest") / 4).alias("mean")).first()
    frequency = np.zeros(1 + max([r["terms"] for r in found], default=0))
    frequency[[r["terms"] for r in found]] = [r["n"] for r in found]
    rarity = np.log(1 + (size["n"] - frequency + 0.5) / (frequency + 0.5))

    pieces = T.StructType([own, *T._parse_datatype_string(
        "doc_tokens long, start long, sequence_id long, offset long, ids binary").fields])
    order = ["place", F.xxhash64("id", "rest")]
    packed = (texts.filter(F.length("rest") > 0).select("id", "doc_tokens", "rest", "place").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_pack(context.broadcast((rarity, size["mean"])), window, shard_docs, to_arrow_schema(pieces)), pieces))
    whole = texts.select("id", "doc_tokens", F.posexplode("windows").alias("at", "w")).select(
        "id", "doc_tokens", (F.col("at") * F.lit(window).cast("long")).alias("start"), "w.sequence_id",
        F.lit(0).cast("long").alias("offset"), "w.ids")
    return whole.unionByName(packed).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of the whole ``documents`` table, with a checksum in place of their ids."""
    return packed_sequences(read_table(spark, root, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
