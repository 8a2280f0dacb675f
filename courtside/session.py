"""Spark session and shared-folder helpers.

Jobs never pick machine-local folders on their own. Stored tables live under the session's
``courtside.workspace`` setting, or else under ``spark.sql.warehouse.dir``; lineage cuts and
streaming progress live under ``spark.checkpoint.dir``. Both are read from the session. One is
derived from the other only when the cluster names just that.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "courtside.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "courtside", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC time, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _named_checkpoints(spark: SparkSession) -> str | None:
    """The checkpoint folder that the cluster names, or None.

    Spark keeps each session's checkpoints in a folder of their own below the one it was given; the
    given one is returned, so that streams find their progress again.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured and (own := spark.sparkContext.getCheckpointDir()):
        configured = own.rstrip("/").rsplit("/", 1)[0]
    return configured.rstrip("/") if configured else None


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding stored tables: the workspace setting, else the SQL warehouse.

    Spark's default warehouse may be on the driver's own disk. A cluster that names neither folder keeps
    its tables below its checkpoint folder, which all executors share; without that one it is refused.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if _strip_scheme(warehouse) != f"{os.getcwd()}/spark-warehouse" or spark.sparkContext.master.startswith("local"):
        return warehouse + "/courtside"
    if shared := _named_checkpoints(spark):
        return shared + "/courtside"
    raise ValueError(f"set {WORKSPACE_CONF}, spark.sql.warehouse.dir or {CHECKPOINT_CONF} to a folder that all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster; derived from the warehouse if unset.

    Without a setting, a cluster whose warehouse is a local folder is refused, as executors could not
    read each other's files.
    """
    context = spark.sparkContext
    configured = _named_checkpoints(spark)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
        if not context.master.startswith("local") and ("://" not in configured or configured.startswith("file:")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured


def namespace_for(source_root: str) -> str:
    """A stable namespace name for the tables derived from one source folder."""
    resolved = _strip_scheme(source_root)
    if "://" not in resolved:
        resolved = os.path.abspath(resolved)
    digest = hashlib.sha1(resolved.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(resolved.rstrip("/")) or "root"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{digest}"
