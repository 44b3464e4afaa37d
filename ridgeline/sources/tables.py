"""Readers for the source tables, stored one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.schemas import BRONZE, LANDING, SOURCE_TABLES


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``.

    Source tables and landing lines are read with their declared schema, so no
    schema is inferred and only the declared columns are read.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = LANDING if name == "landing_lines" else BRONZE.get(name)
    return spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six raw CRM and ERP tables, keyed by name."""
    return {name: read_table(spark, source_dir, name) for name in SOURCE_TABLES}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` shaped as a table: its columns in the table's order, cast to the table's types.

    Columns the table lacks are dropped; a table column missing from ``df`` is NULL.
    """
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
