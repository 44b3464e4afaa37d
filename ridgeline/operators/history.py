"""History operators: newest row per key, validity ranges, previous versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.scratch import fresh_folder


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Keep the newest row per key by ``order``; NULL ``order`` counts as oldest.

    Rows with a NULL in any key are dropped.  ``tie_breakers`` make the choice
    among rows tied on ``order`` deterministic.  The ``row_number() = 1`` form
    lets Spark insert a partial WindowGroupLimit before the shuffle, so a key
    with many rows contributes at most one row per map task.
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    ordering = [F.col(order).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return (present.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def newest_batch_rows(parts: Sequence[DataFrame], key: Column | None) -> DataFrame:
    """A table kept as a full load and later batches, oldest first, as it stands after the last of them.

    A batch's rows take the place of all earlier rows with their ``key``; rows with a NULL key, and all
    rows of a table without one, stay.  Only the keys of batches are aggregated, never those of the full load.
    """
    columns = parts[0].columns
    rows = parts[0].withColumn("_batch", F.lit(0))
    for number, part in enumerate(parts[1:], 1):
        rows = rows.unionByName(part.select(*columns).withColumn("_batch", F.lit(number)))
    if key is None or len(parts) == 1:
        return rows.select(*columns)
    keyed = rows.withColumn("_key", key)
    newest = keyed.where((F.col("_batch") > 0) & F.col("_key").isNotNull()).groupBy("_key").agg(
        F.max("_batch").alias("_newest"))
    return keyed.join(newest, "_key", "left").where(
        F.col("_newest").isNull() | (F.col("_batch") == F.col("_newest"))).select(*columns)


def neighbour_in_key(df: DataFrame, keys: Sequence[Column], order: Sequence[Column], value: Column,
                     out: str, offset: int = 1) -> DataFrame:
    """Add ``out``: ``value`` of the next (``offset=1``) or previous (``-1``) row of the same key.

    Rows are ordered by ``order`` within each key (``order`` should make that
    total).  Unlike a window partitioned by key, a key with a large share of the
    rows is not sent to one task: rows are range-partitioned on (keys, order),
    so a hot key spans several partitions, and the partitioning is fixed by
    writing the rows once to the checkpoint folder.  Neighbours are taken within
    each (key, partition) piece; each piece's boundary row then takes the value
    from the adjacent piece of its key, looked up in a table with one row per
    piece.
    """
    if offset not in (1, -1):
        raise ValueError("offset must be 1 or -1")
    spark = df.sparkSession
    key_names = [f"_k{i}" for i in range(len(keys))]
    ord_names = [f"_o{i}" for i in range(len(order))]
    base = df.select("*", *[k.alias(n) for k, n in zip(keys, key_names)],
                     *[o.alias(n) for o, n in zip(order, ord_names)], value.alias("_v"))
    sort = [F.col(n).asc_nulls_first() for n in key_names + ord_names]
    path = fresh_folder(spark, "neighbours")
    base.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn(
        "_part", F.spark_partition_id()).write.parquet(path)
    staged = spark.read.parquet(path)
    piece = Window.partitionBy(*key_names, "_part").orderBy(*[F.col(n).asc_nulls_first() for n in ord_names])
    within = (F.lead if offset == 1 else F.lag)("_v").over(piece)
    position = F.row_number().over(piece)
    edge = position == (F.count(F.lit(1)).over(Window.partitionBy(*key_names, "_part")) if offset == 1 else 1)
    local = staged.select("*", within.alias("_within"), edge.alias("_edge"))
    # One row per (key, partition) piece: the value at the piece's start and end.
    ordered = F.struct(*[F.col(n) for n in ord_names], F.col("_v"))
    pieces = staged.groupBy(*key_names, "_part").agg(F.min(ordered).alias("_lo"), F.max(ordered).alias("_hi"))
    adjacent = Window.partitionBy(*key_names).orderBy("_part")
    take = F.lead("_lo").over(adjacent) if offset == 1 else F.lag("_hi").over(adjacent)
    # Only pieces that have a neighbour are looked up; NULL keys have theirs like any other.
    links = pieces.select(*[F.col(n).alias(f"_l{n}") for n in key_names], F.col("_part").alias("_lpart"),
                          take.alias("_link")).where(F.col("_link").isNotNull())
    same = F.col("_part") == F.col("_lpart")
    for n in key_names:
        same = same & F.col(n).eqNullSafe(F.col(f"_l{n}"))
    # At most one link per partition border.
    joined = local.join(F.broadcast(links), same, "left").withColumn("_across", F.col("_link").getField("_v"))
    result = F.when(F.col("_edge"), F.col("_across")).otherwise(F.col("_within"))
    return joined.select(*df.columns, result.alias(out))
