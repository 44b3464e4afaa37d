"""Top-k with ties, computed without a global window over all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.scratch import fresh_folder


def top_k_with_ties(df: DataFrame, value: str, k: int, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, rank = 1 + number of rows strictly better.

    The k-th best value is found with a distributed top-k (``orderBy().limit()``
    keeps k rows per task), so only rows at least that good survive the filter.
    Ranks are then computed over the distinct surviving values (at most k of
    them) and joined back.  NULL values are never ranked.  ``df`` is read several
    times, so it is computed once and written to the checkpoint folder.
    """
    path = fresh_folder(df.sparkSession, "ranking")
    df.where(F.col(value).isNotNull()).write.parquet(path)
    ranked = df.sparkSession.read.parquet(path)
    order = F.col(value).desc() if descending else F.col(value).asc()
    edge = ranked.orderBy(order).limit(k).agg(
        (F.min if descending else F.max)(value).alias("edge")).first()["edge"]
    if edge is None:
        return ranked.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    keep = ranked.where(F.col(value) >= edge) if descending else ranked.where(F.col(value) <= edge)
    counts = keep.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    better = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1)
                          .cast("int").alias(rank_col))
    return keep.join(F.broadcast(ranks), value).where(F.col(rank_col) <= k)
