"""Where stored tables go on a cluster, by the folders that its session names."""

import os

import pytest

from courtside.operators import models as md
from courtside.plans import training as tr
from courtside.session import warehouse_root


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as on a cluster that names a checkpoint folder and no warehouse."""
    config, default = type(spark.conf), f"file:{os.getcwd()}/spark-warehouse"
    get = config.get
    monkeypatch.setattr(config, "get", lambda self, key, *rest: default if key == "spark.sql.warehouse.dir" else get(self, key, *rest))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return spark


def test_tables_are_stored_below_the_checkpoint_folder(cluster, scratch):
    assert warehouse_root(cluster) == f"{scratch}/checkpoints/courtside"


def test_trials_are_stored_without_a_warehouse(cluster, small):
    run = tr.ModelRun(cluster, small)
    assert run.trials_frame([md.logistic_trials()[0]]).count() == 1
