"""Bronze and silver as catalog tables with declared columns, dropped and made anew on every load."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridgeline.plans.silver import BUILDERS
from ridgeline.schemas import BRONZE, DEFAULT_AS_OF, SILVER, SOURCE_TABLES
from ridgeline.sources.catalog import insert_rows, recreate_table, stored_columns
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_sources

STORED_COLUMNS = ("layer string, table_name string, column_name string, position int, data_type string, "
                  "row_count bigint")


def recreate_warehouse_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of: datetime = DEFAULT_AS_OF,
                              databases: tuple[str, str] = ("bronze", "silver")) -> DataFrame:
    """Drop and create the twelve bronze and silver tables, fill them, and report every column as stored.

    Whatever stands under a table's name is replaced, columns included.  Bronze takes the raw rows as they are and
    silver the cleansed form of the stored bronze rows.  Inserts are typed: a value that does not fit its column fails
    the load with that table empty.  The load time is no part of the insert; every silver row gets ``as_of`` by
    default.  Files go to new folders under ``root``; ``databases`` names where the two layers stand.
    """
    bronze, silver = databases
    for database in databases:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stamp = {"dwh_create_date": f"TIMESTAMP_NTZ'{as_of.replace(tzinfo=None).isoformat(sep=' ')}'"}

    def fill(layer: str, table: str) -> list[tuple]:
        name = f"{layer}.{table}"
        location = f"{root.rstrip('/')}/{layer}/{table}-{uuid.uuid4().hex[:12]}"
        if layer == bronze:
            recreate_table(spark, name, BRONZE[table], location)
            insert_rows(spark, name, raw[table].select(*BRONZE[table].names))
        else:
            recreate_table(spark, name, SILVER[table], location, stamp)
            insert_rows(spark, name, BUILDERS[table](spark.table(f"{bronze}.{table}"), as_of).drop("dwh_create_date"))
        rows = spark.table(name).count()
        return [("bronze" if layer == bronze else "silver", table, column, position, kind, rows)
                for position, (column, kind) in enumerate(stored_columns(spark, name), 1)]

    report = []
    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        for layer in databases:  # silver reads finished bronze tables
            for columns in pool.map(lambda table: fill(layer, table), SOURCE_TABLES):
                report += columns
    return spark.createDataFrame(report, STORED_COLUMNS)


def recreate_warehouse_tables_job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The declared bronze and silver tables made anew from the raw tables; returns their columns and row counts."""
    return recreate_warehouse_tables(spark, read_sources(spark, source_dir), fresh_folder(spark, "warehouse"), as_of)
