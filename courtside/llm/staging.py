"""Intermediate tables in the folder that the driver and all executors share.

A staged table cuts the lineage: when an executor is lost, later steps read the stored rows again
and nothing before them is recomputed. The folder is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under a new folder, and read back from there."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_kept(docs: DataFrame, kept: DataFrame, id_col: str, content: Column) -> DataFrame:
    """The rows of ``docs`` whose id and ``content`` are a row of ``kept``, each pair once, columns as they are.

    ``content`` tells texts apart and holds no ``=``; ``kept`` has ``id_col`` and it, as ``content``.
    So rows that share an id, or have none, are decided one by one. All steps use the same key, so
    the rows move once.
    """
    key, copy = "key of the kept row", "number of the copy"

    def as_key(text: Column) -> Column:
        return F.concat(text.cast("string"), F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")))

    wanted = kept.select(as_key(F.col("content")).alias(key)).distinct()
    once = Window.partitionBy(key).orderBy(key)
    return (docs.withColumn(key, as_key(content)).join(wanted.hint("merge"), key, "left_semi")
            .withColumn(copy, F.row_number().over(once)).filter(F.col(copy) == 1).select(*docs.columns))
