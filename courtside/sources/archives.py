"""Result files delivered inside zip archives, read on executors.

``scan_archives`` lists the archives under a folder with Spark's ``binaryFile`` source;
``archive_lines`` takes a table that holds archives. One task cuts an archive into its members, still
compressed, and Spark deals those out, so the members of one large archive are unpacked and read side
by side. Nothing is extracted to disk and no archive passes through the driver. Each CSV member is
streamed line by line; a line is returned exactly as stored, without its ``\\n`` terminator (a
byte-order mark or a carriage return stays part of the line, as in a landed file), so the rows can go
straight to the drop-line parser.

An archive that cannot be opened fails its task, and so the job, naming the archive; a folder or
glob that matches no archive fails before any task runs. An archive holds at most 2 GiB, Spark's
limit for one value. The task that cuts it holds it and one compressed member; later tasks hold
one Arrow batch of compressed members (``spark.sql.execution.arrow.maxBytesPerBatch``) and one of lines.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_LINE_SCHEMA = "archive string, member string, line_no int, line string"
MEMBER_SCHEMA = "archive string, member string, method int, size long, crc long, packed binary"

#: Rows emitted per Arrow batch, so a large member never sits in memory whole.
LINES_PER_BATCH = 65536


class ArchiveError(ValueError):
    """An archive that is missing or cannot be read."""


def _members(archive: str, data: bytes, suffix: str) -> Iterator[pd.DataFrame]:
    """The archive's wanted members as they are stored, one at a time."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as bundle:
            for info in bundle.infolist():
                if info.is_dir() or not info.filename.lower().endswith(suffix):
                    continue
                bundle.open(info).close()  # checks the member's own header
                name, extra = struct.unpack_from("<HH", data, info.header_offset + 26)
                start = info.header_offset + 30 + name + extra
                yield pd.DataFrame({"archive": [archive], "member": info.filename, "method": info.compress_type,
                                    "size": info.file_size, "crc": info.CRC, "packed": [data[start:start + info.compress_size]]})
    except (zipfile.BadZipFile, RuntimeError, NotImplementedError, struct.error) as exc:
        raise ArchiveError(f"corrupt archive {archive}: {exc}") from exc


def _split_archives(suffix: str):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["archive"], batch["content"]):
                if data is None:
                    raise ArchiveError(f"missing archive {archive}")
                yield from _members(archive, data, suffix)
    return split


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (row for batch in batches for row in batch.itertuples(index=False)):
        info = zipfile.ZipInfo(row.member)
        info.compress_type, info.compress_size, info.file_size, info.CRC = row.method, len(row.packed), row.size, row.crc
        first = 1
        try:
            with zipfile.ZipExtFile(io.BytesIO(row.packed), "r", info) as stream:
                while lines := [raw.removesuffix(b"\n").decode("utf-8") for raw in islice(stream, LINES_PER_BATCH)]:
                    yield pd.DataFrame({"archive": row.archive, "member": row.member,
                                        "line_no": range(first, first + len(lines)), "line": lines})
                    first += len(lines)
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, UnicodeDecodeError) as exc:
            raise ArchiveError(f"corrupt member {row.member} of archive {row.archive}: {exc}") from exc


def archive_lines(archives: DataFrame, member_suffix: str = ".csv") -> DataFrame:
    """Lines of the CSV members of every row's archive; ``archives`` has the columns archive and content."""
    members = archives.select("archive", "content").mapInPandas(_split_archives(member_suffix.lower()), MEMBER_SCHEMA)
    return members.repartition("archive", "member").mapInPandas(_member_lines, ARCHIVE_LINE_SCHEMA)


def csv_rows(lines: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Archive lines as typed rows; ``columns`` gives each header name's column and type.

    The first line of a member is its header, and fields are found by its names. Byte-order marks,
    carriage returns and spaces around names and fields do not count. Blank lines are left out; an
    empty, missing or non-integer field of an integer column is null.
    """
    fields = F.transform(F.split(F.regexp_replace("line", "^\ufeff|\r$", ""), ","), lambda field: F.trim(field))
    parts = lines.select("archive", "member", "line_no", fields.alias("fields"))
    headers = parts.where("line_no = 1").select("archive", "member", F.col("fields").alias("names"))
    rows = parts.where((F.col("line_no") > 1) & (F.array_join("fields", ",") != "")).join(headers, ["archive", "member"])

    def value(name: str, dtype: str) -> Column:
        at = F.array_position("names", name)
        field = F.when(at > 0, F.nullif(F.get("fields", (at - 1).cast("int")), F.lit("")))
        return field if dtype == "string" else F.when(field.rlike("^[+-]?[0-9]+$"), field.try_cast(dtype))

    return rows.select("archive", "member", "line_no", *[value(n, dtype).alias(c) for n, (c, dtype) in columns.items()])


def scan_archives(spark: SparkSession, path: str, glob: str = "*.zip", member_suffix: str = ".csv") -> DataFrame:
    """Lines of the CSV members of every archive under ``path`` matching ``glob``.

    Columns: ``archive`` (the archive's path), ``member`` (the member's name inside it),
    ``line_no`` (1-based within the member) and ``line``. Archives are found recursively.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    if listing.select("path").isEmpty():
        raise ArchiveError(f"no archive matching {glob} under {path}")
    return archive_lines(listing.withColumnRenamed("path", "archive"), member_suffix)

