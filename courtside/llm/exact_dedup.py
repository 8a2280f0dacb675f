"""Exact deduplication by composable polynomial fingerprints.

A text is hashed in chunks of equal length, all chunks of a block at once, and the chunk hashes
are joined by length-shifted arithmetic: ``H(ab) = H(a) * base^len(b) + H(b)``. The result does not
depend on where the text was cut, so a huge document needs no second pass and no copy of itself.

Texts whose fingerprints and lengths agree are then compared chunk by chunk: per chunk position
the smallest and the largest content of the group must be the same. That is an aggregate with
partial results on the map side, so a group that holds a third of all rows sends one row per map
task. A group whose contents differ (a hash collision) is separated by the texts' SHA-256. What is
known of each group is stored before it is joined to the rows, so that Spark can split a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.staging import rows_kept, staged
from courtside.llm.text import utf8_column
from courtside.sources.tables import read_table

MODULUS = (1 << 31) - 1
BASES = (1_103_515_245, 48_271)
#: Bytes of one hashed chunk, and of one compared chunk.
HASH_CHUNK = 4096
COMPARE_CHUNK = 1 << 16


@lru_cache(maxsize=None)
def _weights() -> np.ndarray:
    """One column per base: ``base^(HASH_CHUNK-1) ... base^0`` modulo the modulus.

    A chunk's weighted sum stays below 2^52, so floating point holds it exactly.
    """
    rows = [(1, 1)]
    for _ in range(HASH_CHUNK - 1):
        rows.append(tuple(power * base % MODULUS for power, base in zip(rows[-1], BASES)))
    return np.array(rows[::-1], dtype=np.float64)


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """The hashes of two adjacent pieces of text from the hashes of each."""
    return tuple((a * pow(base, right_length, MODULUS) + b) % MODULUS for a, b, base in zip(left, right, BASES))


def polynomial_hashes(text: bytes) -> tuple[int, ...]:
    """For each base, ``sum((byte + 1) * base^(bytes after it))`` modulo the modulus."""
    weights, total, whole = _weights(), (0, 0), len(text) // HASH_CHUNK * HASH_CHUNK
    values = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, whole, 256 * HASH_CHUNK):
        block = values[at:min(whole, at + 256 * HASH_CHUNK)].reshape(-1, HASH_CHUNK) + 1.0
        for piece in (block @ weights).astype(np.int64).tolist():
            total = combine(total, piece, HASH_CHUNK)
    rest = (values[whole:] + 1.0) @ weights[whole + HASH_CHUNK - len(text):]
    return combine(total, rest.astype(np.int64).tolist(), len(text) - whole)


def fingerprint(text: bytes) -> int:
    """Both polynomial hashes in one 62-bit number."""
    high, low = polynomial_hashes(text)
    return high << 31 | low


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, sizes, shas = [], [], []
        for text in utf8_column(batch, "text"):
            normal = text.lower()
            prints.append(fingerprint(normal))
            sizes.append(len(normal))
            shas.append(hashlib.sha256(normal).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()), pa.array(shas, pa.string())],
            names=["id", "fingerprint", "n_bytes", "text_sha256"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per compared chunk of each text, in record batches of at most a few MB."""
    names = ["fingerprint", "n_bytes", "chunk_no", "chunk"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    rows: list[tuple] = []
    for batch in batches:
        keys = zip(batch.column("fingerprint").to_pylist(), batch.column("n_bytes").to_pylist())
        for (print_, size), text in zip(keys, utf8_column(batch, "text")):
            normal = text.lower()
            for at in range(0, len(normal), COMPARE_CHUNK):
                rows.append((print_, size, at // COMPARE_CHUNK, normal[at:at + COMPARE_CHUNK]))
                if len(rows) == 64:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are the same but for the case of A-Z; the largest id stays.

    Returns one row per id and text: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text). A null text counts as empty, and all empty texts are
    one group. A repeated row (same id, same text) counts once. A null id never stays where its
    group has another. Other columns of ``docs`` are ignored. No rows give no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           *T._parse_datatype_string("fingerprint long, n_bytes long, text_sha256 string").fields])
    digests = staged(rows.mapInArrow(_digests, schema), "text-digests").distinct()
    key = ["fingerprint", "n_bytes"]

    shared = staged(digests.groupBy(*key).agg(F.count("*").alias("n")).filter("n > 1 and n_bytes > 0").select(*key), "shared-digests")
    suspects = digests.join(shared, key, "left_semi").select("id", *key).distinct()
    mixed = (rows.join(suspects, rows["id"].eqNullSafe(suspects["id"])).select(*key, "text")
             .mapInArrow(_chunks, "fingerprint long, n_bytes long, chunk_no long, chunk binary")
             .groupBy(*key, "chunk_no").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
             .filter("low <> high").select(*key).distinct().withColumn("mixed", F.lit(True)))

    content = F.when(F.col("mixed"), F.col("text_sha256")).otherwise("").alias("content")
    exact = digests.join(mixed, key, "left").select("id", *key, content, "text_sha256")
    groups = staged(exact.groupBy(*key, "content").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    return exact.join(groups, [*key, "content"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate_exactly(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; a repeated row (same id, same text) stays once."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(id_col, F.col("text_sha256").alias("content"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return rows_kept(docs, kept, id_col, F.sha2(F.translate(text, ascii_uppercase, ascii_lowercase).cast("binary"), 256))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, root, "documents"))
