"""Zip archive scanning: members, line numbers and lines exactly as stored, and failures."""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from courtside.sources.archives import ArchiveError, scan_archives


def _write_zip(path: str, members: dict[str, bytes]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as bundle:
        for name, data in members.items():
            bundle.writestr(name, data)


@pytest.fixture(scope="module")
def archive_folder():
    # Made-up result files for the test, with the awkward bytes landed files carry.
    folder = tempfile.mkdtemp(prefix="courtside-archives-")
    _write_zip(os.path.join(folder, "feed1", "day090.zip"), {
        "league=1/results_d090.csv": "﻿Season,DayNum\r\n2026,90\r\n\r\n2026,91".encode("utf-8"),
        "league=2/results_d090.CSV": b"Season,DayNum\n2026,90\n",
        "notes.txt": b"not a result file\n",
        "empty.csv": b"",
        "folder/": b"",
    })
    _write_zip(os.path.join(folder, "feed2", "nested", "day092.zip"), {"r.csv": b"a\n\nb\n"})
    with open(os.path.join(folder, "feed2", "readme.md"), "w") as handle:
        handle.write("ignored: not an archive\n")
    return folder


def test_lines_as_stored(spark, archive_folder):
    rows = scan_archives(spark, archive_folder).collect()
    got = sorted((os.path.basename(r.archive), r.member, r.line_no, r.line) for r in rows)
    assert got == [
        ("day090.zip", "league=1/results_d090.csv", 1, "﻿Season,DayNum\r"),
        ("day090.zip", "league=1/results_d090.csv", 2, "2026,90\r"),
        ("day090.zip", "league=1/results_d090.csv", 3, "\r"),
        ("day090.zip", "league=1/results_d090.csv", 4, "2026,91"),
        ("day090.zip", "league=2/results_d090.CSV", 1, "Season,DayNum"),
        ("day090.zip", "league=2/results_d090.CSV", 2, "2026,90"),
        ("day092.zip", "r.csv", 1, "a"),
        ("day092.zip", "r.csv", 2, ""),
        ("day092.zip", "r.csv", 3, "b"),
    ]


def test_schema(spark, archive_folder):
    df = scan_archives(spark, archive_folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("archive", "string"), ("member", "string"), ("line_no", "int"), ("line", "string")]


def test_long_member_spans_batches(spark):
    folder = tempfile.mkdtemp(prefix="courtside-archives-long-")
    count = 150_000
    _write_zip(os.path.join(folder, "big.zip"), {"big.csv": "".join(f"{i}\n" for i in range(count)).encode()})
    df = scan_archives(spark, folder)
    stats = df.selectExpr("count(*) n", "min(line_no) lo", "max(line_no) hi",
                          "sum(CAST(line_no - 1 = CAST(line AS INT) AS INT)) ok").first()
    assert (stats.n, stats.lo, stats.hi, stats.ok) == (count, 1, count, count)


def test_corrupt_archive_fails(spark):
    folder = tempfile.mkdtemp(prefix="courtside-archives-bad-")
    # Deliberately corrupted archive bytes, made up for the test.
    with open(os.path.join(folder, "broken.zip"), "wb") as handle:
        handle.write(b"PK\x03\x04 this is not a zip archive")
    with pytest.raises(Exception, match="corrupt archive"):
        scan_archives(spark, folder).collect()


def test_missing_folder_fails(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="courtside-archives-none-"), "absent")
    with pytest.raises(Exception):
        scan_archives(spark, missing)


def test_no_matching_archive_fails(spark, archive_folder):
    with pytest.raises(ArchiveError, match="no archive"):
        scan_archives(spark, archive_folder, glob="*.7z")


def test_corrupt_member_fails(spark):
    folder = tempfile.mkdtemp(prefix="courtside-archives-crc-")
    path = os.path.join(folder, "crc.zip")
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_STORED) as bundle:
        bundle.writestr("r.csv", b"Season,DayNum\n2026,90\n")
    # Deliberately damage one stored byte of the member, made up for the test.
    data = bytearray(open(path, "rb").read())
    at = data.index(b"2026,90")
    data[at] = ord("3")
    with open(path, "wb") as handle:
        handle.write(bytes(data))
    with pytest.raises(Exception, match="corrupt member"):
        scan_archives(spark, folder).collect()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_members_of_one_archive_are_read_by_several_tasks(spark, method):
    folder = tempfile.mkdtemp(prefix="courtside-archives-members-")
    with zipfile.ZipFile(os.path.join(folder, "one.zip"), "w", compression=method) as bundle:
        for number in range(40):
            bundle.writestr(f"part-{number}.csv", f"{number}\n" * number)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = scan_archives(spark, folder).selectExpr("*", "spark_partition_id() AS task").toPandas()
    finally:
        spark.conf.unset(coalesce)
    assert rows["task"].nunique() > 1
    assert sorted(zip(rows["member"], rows["line_no"], rows["line"])) == sorted(
        (f"part-{n}.csv", i + 1, str(n)) for n in range(40) for i in range(n))
