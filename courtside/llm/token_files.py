"""Files of token ids in directly addressable codes.

An id is split into bytes, lowest first. Each level of a file holds one byte of every id that reaches
it, a bitmap of the ids that go on to the next level, and a directory of how many do so before each
block of the bitmap. The directory leads from an id to its place in the next level, so any single
token, or run of tokens, is read without decoding what stands before it. Small ids take one byte.

Documents are sorted by id and dealt out to tasks in ranges. Each task writes its own files through
Arrow's file systems; a file counts only if the task that wrote it ended well.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.text import text_pieces
from courtside.session import checkpoint_root
from courtside.sources.tables import read_table

MAGIC = b"TOKENS\x00\x01"
#: Bytes of a bitmap for each entry of its directory.
RANK_BYTES = 64
#: Sections of a file start at multiples of this.
ALIGNED = 64
#: Characters of text that are encoded together, and ids that are read together.
TEXT_CHUNK, ID_CHUNK = 1 << 21, 1 << 20
#: A text whose ids show whether a tokenizer treats words and the punctuation behind them one by one.
PROBE = "Don't stop, they're (at 42nd) l'été_b: x-y!z end."


class Codes:
    """Ids divided among levels as they come: for each level its bytes, and which ids go on."""

    def __init__(self):
        self.size, self.levels = 0, [([], [])]

    def add(self, ids: np.ndarray) -> None:
        self.size += len(ids)
        for level in range(4):
            if level == len(self.levels):
                self.levels.append(([], []))
            more = ids > 0xFF
            self.levels[level][0].append(ids.astype(np.uint8))
            self.levels[level][1].append(more)
            ids = ids[more] >> 8
            if not len(ids):
                return

    def sections(self) -> Iterator[np.ndarray]:
        """For each level its bytes, bitmap and directory."""
        for parts, more in self.levels:
            packed = np.packbits(np.concatenate([np.zeros(0, bool), *more]), bitorder="little")
            bitmap = np.append(packed, np.zeros(-len(packed) % RANK_BYTES, np.uint8))
            blocks = np.bitwise_count(bitmap).reshape(-1, RANK_BYTES).sum(axis=1, dtype=np.uint64)
            yield np.concatenate([np.zeros(0, np.uint8), *parts])
            yield bitmap
            yield np.append(np.uint64(0), np.cumsum(blocks, dtype=np.uint64))


def write_token_file(sink, documents: pa.RecordBatch, codes: Codes) -> None:
    """Write ids and the index of their documents (``id`` and ``end``, the ids up to its end)."""
    index = pa.BufferOutputStream()
    with pa.ipc.new_stream(index, documents.schema) as writer:
        writer.write_batch(documents)
    sections = [index.getvalue(), *map(pa.py_buffer, codes.sections())]
    header = json.dumps({"ids": codes.size, "sections": [s.size for s in sections]}).encode()
    written = 0
    for section in [MAGIC + len(header).to_bytes(8, "little") + header, *sections]:
        written += sink.write(section)
        written += sink.write(bytes(-written % ALIGNED))


class TokenFile:
    """A stored file: ``documents`` (id and end), single tokens and runs of tokens."""

    def __init__(self, buffer: pa.Buffer):
        if buffer[:8].to_pybytes() != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(buffer[8:16].to_pybytes(), "little")
        header, at, sections = json.loads(buffer[16:16 + size].to_pybytes()), 16 + size, []
        for length in header["sections"]:
            at += -at % ALIGNED
            sections.append(buffer[at:at + length])
            at += length
        self.size = header["ids"]
        self.documents = pa.ipc.open_stream(sections[0]).read_all()
        parts = [np.frombuffer(s, kind) for s, kind in zip(sections[1:], [np.uint8, np.uint8, np.uint64] * len(sections))]
        self.levels = list(zip(parts[::3], parts[1::3], parts[2::3]))

    def rank(self, level: int, place: int) -> int:
        """How many of the level's ids before ``place`` go on to the next level."""
        _, bitmap, directory = self.levels[level]
        block, byte = place // (8 * RANK_BYTES), place // 8
        before = int(directory[block]) + int(np.bitwise_count(bitmap[block * RANK_BYTES:byte]).sum())
        return before + (int(bitmap[byte]) & ((1 << place % 8) - 1)).bit_count() if place % 8 else before

    def token(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level, (parts, bitmap, _) in enumerate(self.levels):
            found |= int(parts[place]) << 8 * level
            if not bitmap[place // 8] >> place % 8 & 1:
                break
            place = self.rank(level, place)
        return found

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; in every level they lie side by side."""
        found, at = np.zeros(stop - start, np.uint32), slice(None)
        for level, (parts, bitmap, _) in enumerate(self.levels):
            found[at] |= parts[start:stop].astype(np.uint32) << 8 * level
            bits = np.unpackbits(bitmap[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start]
            on = np.flatnonzero(bits)
            if not len(on):
                break
            at = on if level == 0 else at[on]
            start = self.rank(level, start)
            stop = start + len(on)
        return found


class Encoder:
    """Token ids of texts, with ``end_id`` after each.

    Where a tokenizer drops white space and treats each word by itself, a distinct word is encoded
    once. Others get whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int, most_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.most_words = Tokenizer.from_str(tokenizer_json), end_id, most_words
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = "".join(re.escape(mark) for mark in digits + punctuation if mark not in special)
        self.behind = rf"(\pL)([{marks}])"
        whole = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        self.by_word = whole == list(chain.from_iterable(self._encoded(self._words(pa.array([PROBE])).flatten().to_pylist())))
        self._forget()

    def _forget(self) -> None:
        """No known words but the end of a text, which has the first place."""
        self.known, self.ids = pa.array([""]), np.array([self.end_id], np.uint32)
        self.begin, self.size = np.array([0]), np.array([1])

    def _words(self, texts: pa.Array) -> pa.Array:
        """Words without the punctuation behind them, which begins a word of its own; special tokens stay whole."""
        return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, self.behind, r"\1 \2"))

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Encode new words. Those of letters go together: a text of as many parts as words has one part for each."""
        letters = pc.match_substring_regex(words, r"^\pL+$")
        together, alone = words.filter(letters).to_pylist(), words.filter(pc.invert(letters)).to_pylist()
        groups = [together[at:at + 1000] for at in range(0, len(together), 1000)]
        order, ids, sizes = [], [], []
        for group in groups:
            encoding = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            parts = np.array(encoding.word_ids)
            if parts[-1] + 1 == len(group):
                order += group
                ids.append(np.array(encoding.ids, np.uint32))
                sizes.append(np.bincount(parts))
            else:
                alone += group
        lists = self._encoded(alone)
        sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, sizes[-1].sum()))
        size = np.concatenate(sizes)
        self.begin = np.append(self.begin, len(self.ids) + np.cumsum(size) - size)
        self.known, self.size = pa.concat_arrays([self.known, pa.array(order + alone, pa.string())]), np.append(self.size, size)
        self.ids = np.concatenate([self.ids, *ids])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self._words(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.filter(pc.not_equal(coded.dictionary, ""))
        if len(self.known) > self.most_words:
            self._forget()
        if len(new := distinct.filter(pc.invert(pc.is_in(distinct, self.known)))):
            self._learn(new)
        place = pc.index_in(coded.dictionary, self.known).to_numpy()
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        word = np.insert(place[coded.indices.to_numpy()], ends, 0)
        taken = self.size[word] * (word > 0)
        taken[ends + np.arange(len(ends))] = 1
        upto = np.cumsum(taken)
        ids = self.ids[np.repeat(self.begin[word] - upto + taken, taken) + np.arange(upto[-1])]
        return ids, np.diff(np.append(0, upto[ends + np.arange(len(ends))]))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts the ids, end ids included, and how many each text has. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        reach = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            before = reach[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(reach, before + TEXT_CHUNK, "right")))
            part = texts.slice(at, stop - at)
            if not self.by_word:
                lists = [np.array([*ids, self.end_id], np.uint32) for ids in self._encoded(part.to_pylist())]
                yield np.concatenate(lists), np.array([len(ids) for ids in lists])
            elif stop == at + 1 and reach[at] - before > TEXT_CHUNK:
                pieces = [self._by_word(pa.array([piece]))[0][:-1] for piece in text_pieces(part[0].as_py(), TEXT_CHUNK)]
                ids = np.append(np.concatenate(pieces), np.uint32(self.end_id))
                yield ids, np.array([len(ids)])
            else:
                yield self._by_word(part)
            at = stop


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _write_files(tokenizer, folder: str, end_id: int, file_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        part, number, encoder = TaskContext.get().partitionId(), 0, None
        codes, sizes, owners = Codes(), [], []

        def written() -> pa.RecordBatch:
            nonlocal number, codes, sizes, owners
            documents = pa.RecordBatch.from_arrays([pa.concat_arrays(owners), pa.array(np.cumsum(np.concatenate(sizes)))], names=["id", "end"])
            path = f"{base}/part-{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(path) as sink:
                write_token_file(sink, documents, codes)
            row = {"part": part, "number": number, "file": path[len(base) + 1:], "n_ids": codes.size}
            number, codes, sizes, owners = number + 1, Codes(), [], []
            return pa.RecordBatch.from_pylist([row], pa.schema({"part": pa.int32(), "number": pa.int32(), "file": pa.string(), "n_ids": pa.int64()}))

        for batch in batches:
            encoder, at = encoder or Encoder(tokenizer.value, end_id), 0
            for tokens, lengths in encoder.encode(batch.column("text")):
                codes.add(tokens)
                sizes.append(lengths)
                owners.append(batch.column("id").slice(at, len(lengths)))
                at += len(lengths)
                if codes.size >= file_ids:
                    yield written()
        if sizes:
            yield written()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, file_ids: int = 1 << 24) -> list[tuple[str, int]]:
    """Write all texts as token files to ``folder``, which executors share; returns (path, ids before it).

    Documents come in the order of their ids, null ids first, and each ends with ``end_id``. Texts of one
    id are ordered by content; repeated rows are stored as often as they come. A null text counts as
    empty. Other columns are ignored, and no rows give no files. A file has ``file_ids`` ids and the rest
    of a chunk of text, or one longer document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(text_col).alias("content"), F.monotonically_increasing_id().alias("place"))
    order = [F.asc_nulls_first("id"), F.asc("content"), F.asc("place")]
    files = (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
             .mapInArrow(_write_files(tokenizer, folder, end_id, file_ids), "part int, number int, file string, n_ids long").collect())
    found, before = [], 0
    for row in sorted(files):
        found.append((f"{folder}/{row['file']}", before))
        before += row["n_ids"]
    return found


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
            store, place = _store(path)
            if isinstance(store, fs.LocalFileSystem):
                tokens = TokenFile(pa.memory_map(place).read_buffer())
            else:
                with store.open_input_file(place) as source:
                    tokens = TokenFile(source.read_buffer())
            ends = tokens.documents.column("end").to_numpy()
            starts, sums = np.append(0, ends[:-1]), []
            for start, end in zip(starts.tolist(), ends.tolist()):
                checksum = 0
                for at in range(start, end, ID_CHUNK):
                    checksum = zlib.crc32(tokens.ids(at, min(end, at + ID_CHUNK)).astype("<u4"), checksum)
                sums.append(checksum)
            documents = pa.Table.from_arrays([tokens.documents.column("id"), pa.array(starts + before), pa.array(ends - starts), pa.array(sums, pa.int64())],
                                             names=["id", "start", "n_tokens", "ids_crc32"])
            yield from documents.to_batches(max_chunksize=10_000)


def stored_documents(spark: SparkSession, files: Sequence[tuple[str, int]], id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """What token files hold: for each document its place, its length and the CRC-32 of its ids."""
    schema = T.StructType([T.StructField("id", id_type), *T._parse_datatype_string("start long, n_tokens long, ids_crc32 long").fields])
    return spark.createDataFrame(list(files), "path string, before long").mapInArrow(_read_files, schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table written as token files under the checkpoint folder, and read back."""
    docs = read_table(spark, root, "documents")
    folder = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    files = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return stored_documents(spark, files, docs.schema["doc_id"].dataType)
