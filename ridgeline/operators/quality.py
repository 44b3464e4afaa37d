"""Data-quality operators.  Row checks return the offending rows; profiles
aggregate before any per-value work, so they shuffle only distinct values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.text import is_untrimmed


def duplicate_groups(df: DataFrame, key: str, flag_null: bool = True) -> DataFrame:
    """Keys held by more than one row (and the NULL group when ``flag_null``)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    cond = F.col("row_count") > 1
    if flag_null:
        cond = cond | F.col(key).isNull()
    return counts.where(cond)


def unpivot(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """One row per input row and column: (column name, value as text)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
                      for c in columns])
    return df.select(F.inline(pairs))


def untrimmed_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Distinct values with a leading or trailing space, per column, with row counts."""
    long = unpivot(df, columns).where(is_untrimmed(F.col("value")))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count"))


def value_mapping(df: DataFrame, table_name: str, column: str,
                  clean: Callable[[Column], Column], allowed: Sequence[str] | None = None) -> DataFrame:
    """Each distinct raw value (NULL included) beside its cleansed value and row count.

    Rows are counted first; the cleansing rule then runs once per distinct value.
    With ``allowed``, an ``in_domain`` column says whether the cleansed value is one of them.
    """
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    out = counts.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                        "raw_value", clean(F.col("raw_value")).alias("clean_value"), "row_count")
    if allowed is not None:
        out = out.withColumn("in_domain", F.coalesce(F.col("clean_value").isin(*allowed), F.lit(False)))
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values and blank strings per column.

    The table is unpivoted to (column, value) and counted per distinct pair in
    one aggregation with map-side combining, then summarised per column.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    long = unpivot(df, df.columns)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_string = F.col("column_name").isin(*sorted(string_cols)) if string_cols else F.lit(False)
    blank = is_string & (F.trim(F.col("value")) == F.lit(""))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
    )
    # A table without rows still has a row per column.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(summary, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("row_count", "null_count", "distinct_count", "blank_count")])


def duplicate_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and their difference for one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("row_count"),
                      F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "distinct_rows", (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"))


def check_row(table_name: str, check_name: str, violations: Column, name_col: str = "table_name") -> list[Column]:
    """Projection of one summary row: name, check, violations, passed."""
    v = F.coalesce(violations.cast("long"), F.lit(0))
    return [F.lit(table_name).alias(name_col), F.lit(check_name).alias("check_name"),
            v.alias("violations"), (v == 0).alias("passed")]


def count_check(df: DataFrame, table_name: str, check_name: str, name_col: str = "table_name") -> DataFrame:
    """One summary row whose violations are the rows of a check result."""
    return df.agg(*check_row(table_name, check_name, F.count(F.lit(1)), name_col))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
