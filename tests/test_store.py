"""Stored tables under concurrent, interrupted and partial writes, and positions over large listings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from conftest import to_pandas
from pyspark.sql import functions as F

from courtside.functions.ordering import with_global_position
from courtside.plans import features as pf
from courtside.sources.store import TableStore


def test_every_row_of_a_large_listing_gets_its_position(spark):
    rows = spark.range(300_000).select(F.format_string("%d_%s", F.pmod(F.xxhash64("id"), F.lit(10**9)), F.repeat(F.lit("x"), 150)).alias("key"), "id")
    placed = with_global_position(rows.repartition(24), ["key", "id"])
    found = placed.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (300_000, 300_000, 300_000, 1, 300_000)
    near = placed.alias("a").join(placed.alias("b"), F.col("a.position") + 1 == F.col("b.position"))
    assert near.filter("a.key > b.key").count() == 0


def test_jobs_build_the_same_table_at_once(spark, small, tmp_path):
    previous = spark.conf.get("courtside.workspace", None)
    spark.conf.set("courtside.workspace", str(tmp_path / "fresh"))
    try:
        with ThreadPoolExecutor(3) as pool:
            tables = list(pool.map(lambda job: to_pandas(job(spark, small)), [pf.team_season_features, pf.team_season_features, pf.feature_summary]))
    finally:
        if previous is None:
            spark.conf.unset("courtside.workspace")
        else:
            spark.conf.set("courtside.workspace", previous)
    assert len(tables[0]) == len(tables[1]) > 0 and len(tables[2]) > 0


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    reader = store.write(spark.range(5), "t")
    with pytest.raises(Exception):
        store.write(spark.range(9).select(F.raise_error(F.lit("made up for the test")).cast("bigint").alias("id")), "t")
    assert store.read("t").count() == 5
    store.write(spark.range(7), "t")
    assert (reader.count(), store.read("t").count()) == (5, 7)


def test_replaced_values_leave_the_others(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "season int, n bigint")

    first = store.write(rows((2020, 1), (2021, 2), (2022, 3)), "t", key="season")
    version = store.current("t")
    store.replace(rows((2021, 20)), "t", "season", [2021, 2022])
    assert sorted(map(tuple, store.read("t").collect())) == [(2020, 1), (2021, 20)]
    store.replace(rows((2021, 21), (2022, 30)), "t", "season", [2021, 2022])
    assert sorted(map(tuple, store.read("t").collect())) == [(2020, 1), (2021, 21), (2022, 30)]
    folders = store.current("t")["folders"]
    assert sorted(folders) == ["season=2020", "season=2021", "season=2022"]
    assert folders["season=2020"] == version["folders"]["season=2020"]  # never written again
    opened = {f.rsplit("/", 2)[-2] for f in store.read("t").where("season = 2021").inputFiles()}
    assert "season=2021" in opened and len(store.read("t").where("season = 2021").collect()) == 1
    store.replace(rows((2022, 31)), "t", "season", [2020, 2021, 2022], pointer=version)
    assert sorted(map(tuple, store.read("t").collect())) == [(2022, 31)]
    assert store.write(rows().limit(0), "t", key="season").count() == store.read("t").count() == 0
    assert first.count() == store.read_version("t", version).count() == 3
    store.append(rows((1, 1)), "log")
    store.append(rows((1, 1)), "log")
    assert store.read("log").count() == 2
