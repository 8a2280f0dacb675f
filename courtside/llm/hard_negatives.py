"""Hard negatives: rows of other classes that score nearly as high as an anchor's own positives.

All rows are sorted along a Hilbert curve, so that near vectors lie together, and stored in blocks with
the lowest and highest value of each dimension. From these, interval arithmetic bounds the scores that
an anchor can reach in a block. A search is a window of scores; it reads the blocks that can hold one
of its first few rows, and the more it has found, the fewer these are.

Anchors come in sets of bounded size, each against all blocks: once for the positives, once for the
negatives below each of them. Scores are integers, so every machine finds the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.staging import staged
from courtside.llm.vectors import common_length, dimension_statistics, finite_vectors
from courtside.sources.tables import read_table

#: Bits of each dimension that decide the place on the curve.
CURVE_BITS = 4
#: Searches that meet a block together.
AT_ONCE = 2048


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers (``bits`` bits a dimension) on a Hilbert curve, as bytes that sort like it."""
    axes = cells.T.astype(np.uint32).copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the smaller cubes
        low = np.uint32((1 << bit) - 1)
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(mirrored, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)  # Gray code
    turn = np.zeros(axes.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turn
    spread = axes[None] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None, None] & 1
    return np.packbits(spread.reshape(bits * len(axes), axes.shape[1]).astype(np.uint8), axis=0).T


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    rows = np.ascontiguousarray(rows)
    width = rows.strides[0] if len(rows) else 0
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.py_buffer(rows)])


def _on_curve(dimensions: int, low: np.ndarray, high: np.ndarray):
    """Rows with their vector as bytes and their key; the widest dimensions lead the curve."""
    order = np.argsort(low - high, kind="stable")
    width = np.maximum(high - low, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = finite_vectors(batch.column("vector"), dimensions)
            cells = ((vectors - low) * ((1 << CURVE_BITS) - 1) // width)[:, order]
            keys = hilbert_keys(cells, CURVE_BITS)
            taken = pa.array(at)
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(taken) for c in ("id", "label", "anchor")], _binary(vectors.astype(np.int32)), _binary(keys)],
                                             names=["id", "label", "anchor", "vector", "key"])
    return run


_BLOCK = "block long, rows int, low binary, high binary, ids binary, labels binary, vectors binary"


def _into_blocks(dimensions: int, block_rows: int):
    """Sorted rows, ``block_rows`` at a time, with their bounds. A repeated row counts once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, last = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32).reshape(-1, dimensions)
            if not len(ids):
                continue
            rows = np.column_stack([ids, labels, vectors])
            before = np.concatenate([rows[:1] - 1 if last is None else last, rows[:-1]])
            new, last = (rows != before).any(axis=1), rows[-1:]
            ids, labels, vectors = ids[new], labels[new], vectors[new]
            cuts = range(0, len(ids), block_rows)
            parts = [(ids[at:at + block_rows], labels[at:at + block_rows], vectors[at:at + block_rows]) for at in cuts]
            rows = [(number + i, len(p[0]), p[2].min(axis=0).tobytes(), p[2].max(axis=0).tobytes(), *[c.tobytes() for c in p]) for i, p in enumerate(parts)]
            number += len(parts)
            if rows:
                columns = zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.binary()] * 5])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=[f.split()[0] for f in _BLOCK.split(", ")])
    return run


@dataclass
class Searches:
    """Windows of scores, each an anchor's: the first ``keep`` rows from ``high`` down to ``low`` are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int


class Finds:
    """The best rows that each search has met so far."""

    def __init__(self, searches: Searches):
        self.s = searches
        self.score = np.full((len(searches.anchor), searches.keep), -np.inf)
        self.id = np.zeros(self.score.shape, np.int64)
        self.least = searches.low.astype(np.float64)
        self.up, self.down = np.maximum(searches.vectors, 0), np.minimum(searches.vectors, 0)

    def wanted(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The searches that a block between ``low`` and ``high`` can add to."""
        most, fewest = self.up @ high + self.down @ low, self.up @ low + self.down @ high
        return np.flatnonzero((most[self.s.anchor] >= self.least) & (fewest[self.s.anchor] <= self.s.high))

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, searches: np.ndarray) -> None:
        """Score a block's rows for some of the searches."""
        anchors, place = np.unique(self.s.anchor[searches], return_inverse=True)
        scores = self.s.vectors[anchors] @ vectors.T
        search, row = np.nonzero(scores[place] >= self.least[searches].astype(scores.dtype)[:, None])
        found, search = scores[place[search], row], searches[search]
        anchor = self.s.anchor[search]
        fits = (found <= self.s.high[search]) & ((labels[row] == self.s.labels[anchor]) == self.s.same_label) & (ids[row] != self.s.ids[anchor])
        self._add(search[fits], found[fits].astype(np.float64), ids[row[fits]])

    def _add(self, search: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        touched, place = np.unique(search, return_inverse=True)
        place = np.append(np.repeat(np.arange(len(touched)), self.s.keep), place)
        score, id_ = np.append(self.score[touched].ravel(), score), np.append(self.id[touched].ravel(), id_)
        order = np.lexsort((id_, -score, place))
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        first = order[rank < self.s.keep]
        self.score[touched], self.id[touched] = score[first].reshape(-1, self.s.keep), id_[first].reshape(-1, self.s.keep)
        self.least[touched] = np.maximum(self.least[touched], self.score[touched, -1])


def _search(shared, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value
        finds, kind = Finds(searches), searches.vectors.dtype
        for batch in batches:
            for i in range(batch.num_rows):
                low, high, ids, labels, vectors = (np.frombuffer(batch.column(name)[i].as_buffer(), np.int64 if name in ("ids", "labels") else np.int32)
                                                   for name in ("low", "high", "ids", "labels", "vectors"))
                wanted = finds.wanted(low.astype(kind), high.astype(kind))
                for at in range(0, len(wanted), AT_ONCE):
                    finds.meet(ids, labels, vectors.reshape(-1, dimensions).astype(kind), wanted[at:at + AT_ONCE])
        search, place = np.nonzero(np.isfinite(finds.score))
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(finds.id[search, place]), pa.array(finds.score[search, place].astype(np.int64))],
                                         names=["search", "id", "score"])
    return run


def _first_rows(blocks: DataFrame, searches: Searches, dimensions: int) -> DataFrame:
    """(search, id, score, rank): the first rows of each search over all blocks."""
    found = blocks.mapInArrow(_search(blocks.sparkSession.sparkContext.broadcast(searches), dimensions), "search long, id long, score long")
    by_score = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= searches.keep)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   block_rows: int = 1024, anchors_at_once: int = 50_000) -> DataFrame:
    """For each anchor and each of its first positives, the first negatives that score almost as high.

    ``anchors`` is a condition on the rows of ``vectors``. A score is the inner product of two vectors
    in steps of 1/``scale``; equal scores are ordered by id. Positives are an anchor's nearest rows of
    the same label; a negative has another label and between ``least_percent`` percent of the positive's
    score and all of it. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Ids and labels are integers. Rows with a null id, label or vector take no part, nor do vectors with
    null or non-finite entries or of another length than most. A repeated row counts once; rows that
    share an id but differ are rows of their own, and none is a positive or negative of its own id.
    Other columns are ignored, and an empty table gives no rows. Entries so large that a score could be
    inexact are refused.
    """
    entry = F.transform(vector_col, lambda x: F.when(~F.isnan(x) & (F.abs(x) < 2.0 ** 31 / scale), F.floor(x.cast("double") * scale).cast("int")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.coalesce(anchors, F.lit(False)).alias("anchor"), entry.alias("vector")).filter("id is not null and label is not null"))
    dimensions = common_length(rows, "vector")
    known = dimension_statistics(rows, "vector", dimensions)
    low, high = known["low"], known["high"]
    peak = int(np.maximum(high, -low).astype(object).__pow__(2).sum()) if len(low) else 0
    if peak >= 2 ** 53:
        raise ValueError("entries are too large for exact scores; use a smaller scale")
    exact = np.float32 if peak < 2 ** 24 else np.float64
    if not len(low):
        dimensions, low, high = 1, np.zeros(1, np.int64), np.zeros(1, np.int64)

    coded = staged(rows.mapInArrow(_on_curve(dimensions, low, high), "id long, label long, anchor boolean, vector binary, key binary"), "curve")
    order = ["key", "id", "label", "vector"]
    blocks = staged(coded.drop("anchor").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_into_blocks(dimensions, block_rows), _BLOCK), "vector-blocks")
    chosen = coded.filter("anchor").select("id", "label", "vector").distinct()
    sets = 1 + chosen.count() // anchors_at_once
    found = []
    for number in range(sets):
        table = chosen.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(sets)) == number).toArrow()
        own = (table.column("id").to_numpy(), table.column("label").to_numpy(),
               np.frombuffer(b"".join(table.column("vector").to_pylist()), np.int32).reshape(-1, dimensions).astype(exact))
        every = np.arange(len(own[0]))
        nearest = _first_rows(blocks, Searches(*own, every, np.full(len(every), -np.inf), np.full(len(every), np.inf), True, positives), dimensions).toArrow()
        anchor, positive, score = (nearest.column(c).to_numpy() for c in ("search", "id", "score"))
        below = Searches(*own, anchor, -(-score * least_percent // 100), score.astype(np.float64), False, negatives)
        pairs = _named(vectors.sparkSession, own[0][anchor], positive, score)
        found.append(staged(_first_rows(blocks, below, dimensions).join(pairs, "search").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything


def _named(spark: SparkSession, anchor: np.ndarray, positive: np.ndarray, score: np.ndarray) -> DataFrame:
    """The anchor and positive that each search stands for."""
    table = pa.table({"search": np.arange(len(anchor)), "anchor_id": anchor, "positive_id": positive, "positive_score": score})
    return spark.createDataFrame(table)


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth row of the whole ``embeddings`` table.

    A seventh of the labels is moved on by one first, so that near rows of other classes exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
