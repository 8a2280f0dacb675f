"""Small made-up corpora for the tests; no text is real."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, id string, fingerprint string, copy long"


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """Documents numbered from ``first``, with further columns whose names operators use themselves."""
    return spark.createDataFrame([(first + i, text, "en", "x", None, 7) for i, text in enumerate(texts)], DOCS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and long texts, and repeated rows."""
    rows = [(1, None, None, None, None, None), (2, "", "en", "", "", 0), (3, "One two three four. " * 4000, "en", "a", "b", 1),
            (4, "!!! ...", "de", None, None, None), (4, "!!! ...", "de", None, None, None), (None, "No id here.", "en", "a", "b", 2),
            (5, "x" * 300_000, None, None, None, None), (6, "One two three four. " * 4000, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def words(rng: random.Random, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(count)]


def rows_of(df: DataFrame, key: str = "doc_id") -> pd.DataFrame:
    frame = df.toPandas()
    return frame.sort_values(list(frame.columns[:1]) if key not in frame else [key]).reset_index(drop=True)
