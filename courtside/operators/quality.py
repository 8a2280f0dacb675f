"""Load checks and data-quality audits over any set of tables.

Each audit reads a table once with a single aggregate (one partial aggregate per task, then a
tiny final merge), and turns wide counters into long rows with ``unpivot``. Result sizes are
bounded by columns x seasons, never by rows, so the final orderings run on small frames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _null_counts(df: DataFrame, columns: Sequence[str]) -> list:
    return [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns]


def _long_nulls(wide: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    long = wide.unpivot(list(ids), list(columns), "column_name", "null_count")
    return long.where(F.col("null_count") > 0)


def null_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns with nulls in each table, with the null count and the table's row count."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *_null_counts(df, cols))
        long = _long_nulls(wide, ["__rows"], cols)
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("null_count").cast("bigint").alias("null_count"), F.col("__rows").alias("rows"),
        ))
    return _union(parts)


def null_audit_by_season(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts per table, season and column, with a worst-first rank within each table."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "season"]
        wide = df.groupBy("season").agg(*_null_counts(df, cols))
        long = _long_nulls(wide, ["season"], cols)
        parts.append(long.select(F.lit(name).alias("table_name"), "season", "column_name",
                                 F.col("null_count").cast("bigint").alias("null_count")))
    audit = _union(parts)
    order = Window.partitionBy("table_name").orderBy(
        F.col("null_count").desc(), F.col("season").asc_nulls_first(), F.col("column_name").asc()
    )
    return audit.withColumn("worst_rank", F.row_number().over(order).cast("int"))


def null_columns_per_season(audit: DataFrame) -> DataFrame:
    """Number of distinct columns with nulls per table and season."""
    return audit.groupBy("table_name", "season").agg(F.count_distinct("column_name").alias("columns_with_nulls"))


def rows_per_season(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored rows per season of each table, a null season counted as its own group."""
    parts = [
        df.groupBy("season").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "season", "row_count")
        for name, df in tables.items()
    ]
    return _union(parts)


def season_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null seasons of each table in order, with the ends of the span marked."""
    parts = [
        df.where(F.col("season").isNotNull()).select("season").distinct()
        .select(F.lit(name).alias("table_name"), "season")
        for name, df in tables.items()
    ]
    seasons = _union(parts)
    order = Window.partitionBy("table_name").orderBy("season")
    whole = Window.partitionBy("table_name")
    indexed = seasons.withColumn("season_index", F.row_number().over(order).cast("int"))
    return indexed.select(
        "table_name", "season", "season_index",
        (F.col("season_index") == 1).alias("is_first"),
        (F.col("season_index") == F.count(F.lit(1)).over(whole)).alias("is_last"),
    )


def load_check_report(spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Row count and season range of every table; a table that cannot be read gets null rows.

    ``readers`` maps table names to functions that open them, so that a missing or broken
    table is reported instead of stopping the report.
    """
    schema = "table_name string, rows bigint, min_season int, max_season int"
    parts = []
    for name, open_table in readers.items():
        try:
            df = open_table()
            if "season" in df.columns:
                part = df.agg(F.count(F.lit(1)).alias("rows"), F.min("season").cast("int").alias("min_season"),
                              F.max("season").cast("int").alias("max_season"))
            else:
                part = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(None).cast("int").alias("min_season"),
                              F.lit(None).cast("int").alias("max_season"))
            parts.append(part.select(F.lit(name).alias("table_name"), "rows", "min_season", "max_season"))
        except (AnalysisException, OSError):
            parts.append(spark.createDataFrame([(name, None, None, None)], schema))
    return _union(parts)


def class_balance(split_rows: DataFrame, label: str = "team1_won") -> DataFrame:
    """Rows, season range and label mean per split, plus one row ``all`` over every split."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min("season").cast("int").alias("min_season"),
        F.max("season").cast("int").alias("max_season"),
        F.avg(label).alias("positive_rate"),
    ]
    per_split = split_rows.groupBy("split").agg(*aggs)
    overall = split_rows.agg(*aggs).select(F.lit("all").alias("split"), "*")
    return per_split.unionByName(overall)


def feature_summary(df: DataFrame, prefix: str = "diff_") -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every column starting with ``prefix``."""
    cols = [c for c in df.columns if c.startswith(prefix)]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def season_null_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null counts per season and column over ``columns``, ranked worst first over all rows.

    The rank's window holds at most seasons x columns rows.
    """
    wide = df.groupBy("season").agg(*_null_counts(df, columns))
    long = _long_nulls(wide, ["season"], columns).select(
        "season", "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )
    order = Window.orderBy(F.col("null_count").desc(), F.col("season").asc_nulls_first(), F.col("column_name").asc())
    return long.withColumn("worst_rank", F.row_number().over(order).cast("int"))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
