"""Stored tables as Parquet folders under one namespace folder.

A table is a folder ``<root>/<namespace>/<name>``. A write makes new folders in it, one for each value
of a key column such as the season, and a small pointer file, published in one step at the end, names
the folder of every value. A reader follows the newest pointer once and opens just these folders: no
write changes or removes stored files, so jobs may build the same table at the same time, and a write
that stops half-way changes nothing. ``replace`` points single values to new folders. Append-only
tables (histories, quarantines) get a folder per append and need no pointer.

Superseded versions stay until the cluster's retention removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from courtside.session import namespace_for, warehouse_root


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; it appears under its name only when it is complete."""
    fs, target = _jvm_path(spark, path)
    _, draft = _jvm_path(spark, f"{path}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(draft, target):
        raise OSError(f"could not publish {path}")


def publish(spark: SparkSession, folder: str, payload: dict) -> None:
    """Add a record to ``folder``; the newest is the current one, and no record is ever changed."""
    write_text_file(spark, f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex}.json", json.dumps(payload, sort_keys=True))


def published(spark: SparkSession, folder: str) -> dict | None:
    """The newest record of ``folder``, or None."""
    fs, hpath = _jvm_path(spark, folder)
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    newest = max((name for name in names if name.endswith(".json")), default=None)
    return None if newest is None else json.loads(read_text_file(spark, f"{folder}/{newest}"))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class TableStore:
    """Named Parquet tables in one namespace folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str, namespace: str | None = None) -> TableStore:
        """The store of tables derived from one source folder, under the session's warehouse."""
        name = namespace or namespace_for(source_root)
        return cls(spark, f"{warehouse_root(spark)}/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointer(self, name: str) -> str:
        return f"{self.path(name)}/_pointers"

    def exists(self, name: str) -> bool:
        return self.current(name) is not None or path_exists(self.spark, f"{self.path(name)}/appended")

    def current(self, name: str) -> dict | None:
        """The pointer: ``schema``, ``key``, ``folders`` (of each key value, as ``key=value``) and ``note``."""
        return published(self.spark, self._pointer(name))

    def read(self, name: str) -> DataFrame:
        if pointer := self.current(name):
            return self.read_version(name, pointer)
        return self.spark.read.parquet(f"{self.path(name)}/appended").drop("append_id")

    def read_version(self, name: str, pointer: dict) -> DataFrame:
        """The table as it was when ``pointer`` was current; a filter on its key opens only those folders."""
        schema = StructType.fromJson(pointer["schema"])
        if not pointer["folders"]:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*[f"{self.path(name)}/{f}" for f in pointer["folders"].values()]).select(*schema.names)

    def _publish(self, name: str, df: DataFrame, key: str | None, before: dict[str, str], note: dict | None) -> DataFrame:
        version = f"version=v{uuid.uuid4().hex}"
        writer = df.write.partitionBy(key) if key else df.write
        writer.parquet(f"{self.path(name)}/{version}")
        folders = {"": version}
        if key:
            fs, hpath = _jvm_path(self.spark, f"{self.path(name)}/{version}")
            values = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
            folders = before | {value: f"{version}/{value}" for value in values if value.startswith(f"{key}=")}
        schema = StructType([StructField(f.name, f.dataType) for f in df.schema.fields])
        pointer = {"schema": schema.jsonValue(), "key": key, "folders": folders, "note": note}
        publish(self.spark, self._pointer(name), pointer)
        return self.read_version(name, pointer)

    def write(self, df: DataFrame, name: str, key: str | None = None, note: dict | None = None) -> DataFrame:
        """Make ``df`` the table ``name``, in folders by ``key`` if given; returns a reader of the stored rows."""
        return self._publish(name, df, key, {}, note)

    def replace(self, df: DataFrame, name: str, key: str, values: Sequence[int], note: dict | None = None,
                pointer: dict | None = None) -> DataFrame:
        """Put ``df`` in place of all stored rows whose ``key`` is one of ``values``; it has no other values.

        The other rows are those of ``pointer``, by default the current one.
        """
        before = (pointer or self.current(name) or {"folders": {}})["folders"]
        gone = {f"{key}={value}" for value in values}
        return self._publish(name, df, key, {value: folder for value, folder in before.items() if value not in gone}, note)

    def append(self, df: DataFrame, name: str, key: str | None = None) -> None:
        """Add rows to an append-only table, in folders by ``key`` if given."""
        writer = df.write.partitionBy(key) if key else df.write
        writer.parquet(f"{self.path(name)}/appended/append_id={uuid.uuid4().hex}")

    def materialize(self, name: str, build: Callable[[], DataFrame], force: bool = False, key: str | None = None) -> DataFrame:
        """Reuse the stored table ``name`` unless forced; otherwise build, store and reuse it."""
        if not force and self.exists(name):
            return self.read(name)
        return self.write(build(), name, key)

    def write_record(self, name: str, payload: dict) -> None:
        """Make ``payload`` the current record ``name``."""
        publish(self.spark, self.path(name), payload)

    def read_record(self, name: str) -> dict | None:
        """The current record ``name``, or None."""
        return published(self.spark, self.path(name))
