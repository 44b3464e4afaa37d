"""Dense surrogate keys over a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order columns, sorted within each
partition and written once as a Parquet table in the session's checkpoint
folder, so that the partitioning is fixed and later reads prune columns.
Per-partition row counts (one small row per partition, gathered the way
``zipWithIndex`` gathers them) become offsets that are broadcast; each row's key
is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.scratch import fresh_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def assign_dense_key(df: DataFrame, key: str, order: Sequence[Column], num_partitions: int | None = None,
                     divide_by: Sequence[Column] | None = None) -> DataFrame:
    """Add ``key`` numbering the rows 1..N without gaps in ``order``.

    ``order`` should end with enough tie-breakers to make it total; rows that
    are still tied are exact duplicates, so their relative order does not matter.
    Spark samples the columns that divide the rows into ranges on its driver.  Where
    ``order`` holds long texts, name shorter columns that follow the same order in ``divide_by``.
    """
    return assign_dense_key_counted(df, key, order, num_partitions, divide_by)[0]


def assign_dense_key_counted(df: DataFrame, key: str, order: Sequence[Column], num_partitions: int | None = None,
                             divide_by: Sequence[Column] | None = None) -> tuple[DataFrame, int]:
    """:func:`assign_dense_key` that also returns N, known from the partition counts."""
    spark = df.sparkSession
    # Without a fixed count, adaptive execution sizes the range partitions from the data;
    # coalesced partitions keep their order, so partition ids still follow the key order.
    ranges = divide_by or order
    ranged = (df.repartitionByRange(*ranges) if num_partitions is None
              else df.repartitionByRange(num_partitions, *ranges))
    staged = (ranged
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)))
    path = fresh_folder(spark, f"keys-{key}")
    staged.write.parquet(path)
    staged = spark.read.parquet(path)
    # One small row per partition: its row count, turned into a running offset.
    counts = sorted((r["_part"], r["_rows"]) for r in
                    staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, total = [], 0
    for part, rows in counts:
        offsets.append((part, total))
        total += rows
    offset_table = spark.createDataFrame(offsets, "_part int, _offset long")
    keyed = staged.join(F.broadcast(offset_table), "_part")
    return keyed.select((F.col("_offset") + F.col("_pos") + 1).cast("long").alias(key),
                        *[c for c in df.columns]), total
