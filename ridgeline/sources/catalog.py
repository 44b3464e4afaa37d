"""Tables and views in Spark's catalog: declared tables, typed inserts and builds that switch as one.

Every table made here keeps its files in a folder of the caller's choice.  Dropping it removes the
catalog entry only, never data.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridgeline.schemas import MAX_TEXT


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def free_name(spark: SparkSession, name: str) -> None:
    """Make a catalog name unused, whatever stands under it.

    Views and tables with files of their own are dropped.  A table whose files belong to the catalog would lose
    them, so it is renamed to ``<name>_replaced_...`` instead.
    """
    if "." not in name:
        spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:8]}")
    else:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                   defaults: Mapping[str, str] | None = None, text_width: int = MAX_TEXT) -> None:
    """Drop what stands under ``name`` and create an empty table with exactly the columns of ``schema``.

    Text columns hold at most ``text_width`` characters.  ``defaults`` gives columns an SQL expression that an
    insert without them fills in.  ``location`` should be an unused folder.
    """
    free_name(spark, name)
    columns = []
    for field in schema.fields:
        text = isinstance(field.dataType, T.StringType)
        column = f"{field.name} {f'VARCHAR({text_width})' if text else field.dataType.simpleString()}"
        default = (defaults or {}).get(field.name)
        columns.append(f"{column} DEFAULT {default}" if default else column)
    spark.sql(f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet LOCATION {_literal(location)}")


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Insert ``rows`` into a declared table by column name; columns left out get their default.

    The insert fails, and adds nothing, when a column's type does not suit the table's, a number is out of range
    or a text is too long.
    """
    columns = ", ".join(rows.columns)
    spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)


def publish_build(spark: SparkSession, build: str, folders: Mapping[str, str], location: str,
                  pointer: str = "gold_build") -> None:
    """Make the tables in ``folders`` (name to Parquet folder) queryable by name, all switched in one step.

    Each name is a view over one partition of its ``<name>_builds`` table.  All views read the partition's name
    from the ``pointer`` view, so replacing that one view moves every name to the new build together, and any
    query sees objects of a single build.  Spark turns the pointer into a constant when it plans a query: only the
    build's own folder is listed and read.  Every session of the same catalog sees the views.  Earlier objects
    under the names are replaced (see :func:`free_name`); ``location`` is a folder for the catalog tables.
    """
    columns = {name: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
               for name, path in folders.items()}
    new = [name for name in folders if _published_columns(spark, name) != columns[name]]
    # Names that change their kind or columns are missing for a moment rather than of another build.
    for name in new:
        free_name(spark, name)
    for name in new:
        free_name(spark, f"{name}_builds")
        spark.sql(f"CREATE TABLE {name}_builds ({columns[name]}, build_id STRING) USING parquet PARTITIONED BY (build_id) "
                  f"LOCATION {_literal(f'{location}/{name}-{uuid.uuid4().hex[:12]}')}")
    for name, path in folders.items():
        spark.sql(f"ALTER TABLE {name}_builds ADD PARTITION (build_id = {_literal(build)}) LOCATION {_literal(path)}")
    if spark.catalog.tableExists(pointer) and _kind(spark, pointer) != "VIEW":
        free_name(spark, pointer)
    spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT {_literal(build)} AS build_id")
    for name in new:
        names = ", ".join(part.split(" ")[0] for part in columns[name].split(", "))
        spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ('build_columns' = {_literal(columns[name])}) AS SELECT {names} "
                  f"FROM {name}_builds WHERE build_id = (SELECT build_id FROM {pointer})")


def _kind(spark: SparkSession, name: str) -> str:
    return spark.catalog.getTable(name).tableType


def _published_columns(spark: SparkSession, name: str) -> str | None:
    """The columns of a view that :func:`publish_build` made; None if the name is free or holds something else."""
    if not spark.catalog.tableExists(name) or _kind(spark, name) != "VIEW":
        return None
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties.get("build_columns")


def stored_columns(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """(name, type) of a table's columns as stored, in order; types as in SQL, texts as STRING."""
    return [(f.name.lower(), f.dataType.simpleString().upper()) for f in spark.table(name).schema.fields]
