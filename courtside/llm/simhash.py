"""SimHash near-duplicates: a binary trie joined with itself.

Two fingerprints within ``max_bits`` differing bits agree on at least one of ``max_bits + 1`` parts
of their bits, so each fingerprint goes to one bucket per part, and every link lies in a bucket. A
bucket with too many members is divided again by the same rule over its remaining bits, however
often it takes; nothing is capped.

In a task, the sorted fingerprints of a bucket are a binary trie whose nodes are index ranges. Pairs
of nodes go down together, add up the bits in which they differ and are dropped above the budget.
Pairs of ranges that are already connected are dropped too: thousands of near copies then yield a
star of links, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.components import connected_components
from courtside.llm.staging import rows_kept, staged
from courtside.llm.text import byte_pieces, utf8_column
from courtside.sources.tables import read_table

SEED = 42
ALL_BITS = (1 << 64) - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint as an unsigned number; zero for a text without words."""
    ones, total, kept = np.zeros(64, np.int64), 0, []
    for piece in byte_pieces(text.lower()):
        words = kept + piece.split()
        if len(words) < shingle_words:
            kept = words
            continue
        kept = words[len(words) - shingle_words + 1:]
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in map(b" ".join, shingles)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(kept), SEED) if kept else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in utf8_column(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("content"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             names=["id", "content", "fingerprint"])
    return run


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``label`` (the smallest index known to be connected to each) after connecting the pairs."""
    while len(left):
        a, b = label[left], label[right]
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    return label


def trie_components(prints: np.ndarray, starts: np.ndarray, max_bits: int, at_once: int = 1 << 19) -> np.ndarray:
    """For each fingerprint the smallest index it is connected to within its bucket.

    ``prints`` are unsigned and sorted within each bucket; ``starts`` has the first index of each
    bucket. At most about ``at_once`` node pairs go down together; the others wait.
    """
    size = len(prints)
    zeros = np.zeros((65, size + 1), np.int32)  # by depth: fingerprints before an index with a 0 there
    for depth in range(64):
        np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1) == 0, out=zeros[depth, 1:])
    label = np.arange(size)
    ends = np.append(starts[1:], size)
    waiting = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        depth, pairs = waiting.pop()
        changes = np.append(0, np.cumsum(label[1:] != label[:-1]))
        low, high, low2, high2, _ = pairs
        joined = (changes[low] == changes[high - 1]) & (changes[low2] == changes[high2 - 1]) & (label[low] == label[low2])
        pairs = pairs[:, ~joined]
        while pairs.shape[1] and depth < 64:
            if pairs.shape[1] > at_once:
                half = pairs.shape[1] // 2
                waiting.append((depth, pairs[:, half:]))
                pairs = pairs[:, :half]
            low, high, low2, high2, differing = pairs
            middle = low + zeros[depth][high] - zeros[depth][low]
            middle2 = low2 + zeros[depth][high2] - zeros[depth][low2]
            twice = low == low2  # a node with itself: its mixed pair comes once
            pairs = np.concatenate([
                np.stack([low, middle, low2, middle2, differing]),
                np.stack([middle, high, middle2, high2, differing]),
                np.stack([low, middle, middle2, high2, differing + 1]),
                np.stack([middle, high, low2, middle2, differing + 1])[:, ~twice]], axis=1)
            low, high, low2, high2, differing = pairs
            alone = (low == low2) & (high - low == 1)
            pairs = pairs[:, (high > low) & (high2 > low2) & (differing <= max_bits) & ~alone]
            depth += 1
        label = _merge(label, pairs[0], pairs[2])
    return label


def _bucket_links(max_bits: int, rows_at_once: int):
    """Links (node, lead) within each bucket; the rows of a partition come sorted by bucket."""
    def links(table: pa.Table) -> pa.RecordBatch:
        buckets = table.column("bucket").to_numpy()
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.lexsort((prints, buckets))
        buckets, prints = buckets[order], prints[order]
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        label = trie_components(prints, starts, max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        ids = table.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(order[linked])), ids.take(pa.array(order[label[linked]]))],
                                          names=["node", "lead"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows_at_once:
                table = pa.Table.from_batches(held)
                buckets = table.column("bucket").to_numpy()
                whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
                if whole:
                    yield links(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))
    return run


def _parts(mask: int, count: int) -> list[int]:
    """``mask`` with one more of ``count`` equal parts of the bits it lacks, for each part."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in part) for part in np.array_split(free, count)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _bucketed(nodes: DataFrame, max_bits: int, max_bucket: int) -> DataFrame:
    """``nodes`` (id, fingerprint) once per bucket, as (bucket, fingerprint, id); no bucket above ``max_bucket``."""
    done, masks = None, [0]
    rows = nodes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(p)).cast("long") for p in _parts(m, max_bits + 1)]))])
        rows = rows.withColumn("mask", F.explode(finer[F.col("mask")]))
        rows = rows.withColumn("bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        large = staged(rows.groupBy("bucket").count().filter(F.col("count") > max_bucket).select("bucket"), "large-buckets")
        masks = sorted({p for m in masks for p in _parts(m, max_bits + 1)})
        if large.isEmpty() or ALL_BITS in masks:
            return rows.select("bucket", "fingerprint", "id") if done is None else done.unionByName(
                rows.select("bucket", "fingerprint", "id"))
        small = rows.join(large, "bucket", "left_anti").select("bucket", "fingerprint", "id")
        done = small if done is None else done.unionByName(small)
        rows = rows.join(large, "bucket", "left_semi").select("id", "fingerprint", "mask")


def _content(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 3,
             max_bucket: int = 200_000) -> DataFrame:
    """``id``, ``content`` and ``fingerprint`` of each row, and ``first``: the row its group is named after.

    A row is known by its id and content, as different texts may share an id.
    """
    rows = docs.select(F.col(id_col).alias("id"), _content(text_col).alias("content"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("content", T.LongType()),
                           T.StructField("fingerprint", T.LongType())])
    prints = staged(rows.mapInArrow(_fingerprints(shingle_words), schema), "simhash")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "content"))
    nodes = staged(prints.groupBy("fingerprint").agg(first.alias("id")), "simhash-nodes")
    pair = T.StructType([T.StructField(name, nodes.schema["id"].dataType) for name in ("node", "lead")])
    links = (_bucketed(nodes.filter("not id.unnamed"), max_bits, max_bucket).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_bucket_links(max_bits, max_bucket), pair))
    groups = nodes.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("lead", "id").alias("first"))
    return prints.join(groups, "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3, max_bucket: int = 200_000) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of ``max_bits`` differing bits or fewer reach. A
    null text counts as empty; texts without words share fingerprint zero. A row with a null id
    belongs to the group of its fingerprint but names and joins none. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits, max_bucket).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row of ``docs`` with the smallest id of each near-duplicate group, columns as they are."""
    kept = _grouped(docs, id_col, text_col).select(F.col("first.id").alias(id_col), "first.content").distinct()
    return rows_kept(docs, kept, id_col, _content(text_col))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
