"""Contiguous shards of near equal size: the smallest feasible capacity, then greedy cuts.

Equal texts form an atomic group that no cut divides.  Groups stand in the order of
their smallest document id.  A capacity is feasible when filling shards greedily,
group by group, needs no more than the wanted number of shards; the smallest such
capacity is found by binary search.  Groups larger than a fair share then get shards of
their own, and the same search spreads what stands between them over the other shards, as
long as that makes no shard larger than the first capacity.

The greedy check needs to know which group covers a given position of the running
total.  Spark's driver never holds all groups: it works on a summary with a bounded
number of cells, which tells for most capacities whether they are feasible, and asks
Spark for finer cells only around the cuts that are still open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.keys import assign_dense_key
from ridgeline.sources.scratch import fresh_folder

CELLS_PER_SHARD = 256


class _Starts:
    """Where groups start in the running total, known exactly or within cells."""

    def __init__(self, total: int):
        self.total = total
        self.cells: list[tuple[int, int, int, int]] = [(0, total, 0, total)]  # from, to, first start, last start

    def covering(self, position: int) -> tuple[int, int, tuple[int, int] | None]:
        """Bounds of the start of the group at ``position``, and the cell to refine when they differ."""
        i = bisect_right(self.cells, position, key=lambda c: c[0]) - 1
        low, high, first, last = self.cells[i]
        if position >= last:
            return last, last, None
        if position < first:
            return self.cells[i - 1][3], self.cells[i - 1][3], None
        return first, position, (low, high)

    def refine(self, finer: dict[tuple[int, int], list[tuple[int, int, int, int]]]) -> None:
        self.cells = sorted(c for old in self.cells for c in finer.get(old[:2], [old]))

    def greedy(self, capacity: int, shards: int, hopeful: bool,
               alone: list[tuple[int, int]]) -> tuple[bool, list[int], set[tuple[int, int]]]:
        """Fill shards up to ``capacity``; where a start is open, take its best or worst bound.

        The groups in ``alone``, as (start, end) in order, fill a shard each, whatever their size.
        """
        start, cuts, unsure = 0, [], set()
        for _ in range(shards):
            i = bisect_left(alone, start, key=lambda g: g[0])
            border = alone[i][0] if i < len(alone) else self.total
            if border == start < self.total:
                border = alone[i][1]
            elif start + capacity < border:
                border = 0
            if border == self.total:
                return True, cuts, unsure
            if border:
                start = border
                cuts.append(start)
                continue
            worst, best, cell = self.covering(start + capacity)
            if cell:
                unsure.add(cell)
            after = best if hopeful else worst
            if after <= start:
                return False, cuts, unsure
            start = after
            cuts.append(start)
        return False, cuts, unsure


def _cells(groups: DataFrame, ranges: list[tuple[int, int]], parts: int) -> dict[tuple[int, int], list]:
    """Each range of the running total cut into ``parts`` cells with the first and last start in them."""
    found: dict[tuple[int, int], list] = {r: [] for r in ranges}
    cell: Column = F.lit(None).cast("struct<low:long,high:long,width:long>")
    for low, high in ranges:
        width = max(1, -(-(high - low) // parts))
        cell = F.when((F.col("start") >= low) & (F.col("start") < high), F.struct(
            F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"),
            F.lit(width).cast("long").alias("width"))).otherwise(cell)
    rows = (groups.select("start", cell.alias("c")).where(F.col("c").isNotNull())
            .select("start", "c", F.expr("(start - c.low) div c.width").alias("k"))
            .groupBy("c", "k").agg(F.min("start").alias("first"), F.max("start").alias("last")).collect())
    for r in rows:
        low, high, width = r["c"]
        at = low + r["k"] * width
        found[low, high].append((at, min(high, at + width), r["first"], r["last"]))
    for (low, high), cells in found.items():
        cells.sort()
        # Cells without a start join the one before, so that the cells of a range leave no gap.
        for i, (at, _, first, last) in enumerate(cells):
            cells[i] = (low if i == 0 else at, cells[i + 1][0] if i + 1 < len(cells) else high, first, last)
    return found


def _smallest(known: _Starts, infeasible: int, feasible: int, shards: int, hopeful: bool, alone: list[tuple[int, int]]) -> int:
    while feasible - infeasible > 1:
        middle = (infeasible + feasible) // 2
        if known.greedy(middle, shards, hopeful, alone)[0]:
            feasible = middle
        else:
            infeasible = middle
    return feasible


def _search(groups: DataFrame, known: _Starts, least: int, shards: int, alone: list[tuple[int, int]]) -> tuple[int, list[int]]:
    """The smallest feasible capacity from ``least`` on, and the cuts of greedy filling."""
    while True:
        sure = _smallest(known, least - 1, known.total, shards, False, alone)
        possible = _smallest(known, least - 1, sure, shards, True, alone)
        _, cuts, unsure = known.greedy(possible, shards, True, alone)
        if not unsure:
            return possible, cuts
        unsure |= known.greedy(sure, shards, False, alone)[2]
        known.refine(_cells(groups, sorted(unsure), CELLS_PER_SHARD))


def even_cuts(groups: DataFrame, total: int, shards: int) -> list[int]:
    """The starts at which to cut so that the largest shard is as small as can be and the others are near equal.

    ``groups`` has one row per atomic group with its ``size`` and its ``start`` in the running total.
    """
    known = _Starts(total)
    known.refine(_cells(groups, [(0, total)], CELLS_PER_SHARD * shards))
    large = [(r["size"], r["start"]) for r in groups.orderBy(F.desc("size"), "start").limit(shards).select("size", "start").collect()]
    capacity, cuts = _search(groups, known, max(large[0][0], -(-total // shards)), shards, [])
    # Larger than a fair share of what still larger groups leave.
    rest, oversized = total, 0
    while oversized < min(len(large), shards - 1) and large[oversized][0] * (shards - oversized) > rest:
        rest -= large[oversized][0]
        oversized += 1
    # Where groups and the stretches between them need too many shards, the smallest of these groups share theirs.
    for count in range(oversized, 0, -1):
        alone = sorted((start, start + size) for size, start in large[:count])
        if not known.greedy(capacity, shards, True, alone)[0]:
            continue
        rest = total - sum(size for size, _ in large[:count])
        least = max(1, -(-rest // (shards - count)), large[count][0] if count < len(large) else 0)
        spread, spread_cuts = _search(groups, known, least, shards, alone) if _fits(alone, total, shards) else (total, [])
        if spread <= capacity:
            return spread_cuts
    return cuts


def _fits(alone: list[tuple[int, int]], total: int, shards: int) -> bool:
    """Whether there are shards enough for the groups in ``alone`` and each stretch between them."""
    borders = {0, total, *(b for group in alone for b in group)}
    return len(borders) - 1 <= shards


def _running_total(groups: DataFrame) -> DataFrame:
    """Groups in the order of ``first`` with their ``start``: the size of all groups before."""
    spark = groups.sparkSession
    path = fresh_folder(spark, "shard-groups")
    (groups.repartitionByRange("first").sortWithinPartitions("first")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    placed = spark.read.parquet(path)
    # One row per range partition comes to Spark's driver.
    sums, before, starts = sorted(placed.groupBy("part").agg(F.sum("size")).collect()), 0, []
    for part, size in sums:
        starts.append((part, before))
        before += size
    offsets = spark.createDataFrame(starts, "part int, part_start long")
    within = F.sum("size").over(Window.partitionBy("part").orderBy("first")) - F.col("size")
    return placed.withColumn("within", within).join(F.broadcast(offsets), "part").select(
        "first", "size", (F.col("part_start") + F.col("within")).alias("start"))


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  overhead: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document.

    A document's size is its UTF-8 bytes plus ``overhead``.  A NULL text counts as an
    empty one and is in one group with those.  The largest shard is as small as
    contiguous groups allow; a group larger than a fair share fills a shard of its
    own unless that would enlarge the largest, and the others are near equal.
    ``slot`` numbers a shard's documents from 0 without gaps.  An empty table gives no rows.
    Only digests are shuffled, never texts.
    """
    spark = docs.sparkSession
    value = F.coalesce(F.col(text), F.lit(""))
    path = fresh_folder(spark, "shard-digests")
    docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(value) + overhead).cast("long").alias("size"),
                F.crc32(F.encode(value, "UTF-8")).alias("text_crc32"), F.md5(F.encode(value, "UTF-8")).alias("same")
                ).write.parquet(path)
    digests = spark.read.parquet(path)
    groups = digests.groupBy("same").agg(F.min("doc_id").alias("first"), F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0]
    cuts: list[int] = []
    if total:
        placed_path = fresh_folder(spark, "shard-starts")
        _running_total(groups.select("first", "size")).write.parquet(placed_path)
        placed = spark.read.parquet(placed_path)
        starts = even_cuts(placed, total, shards)
        cuts = [r["first"] for r in placed.where(F.col("start").isin(starts)).select("first").collect()]
    shard = sum((F.when(F.col("first") >= c, 1).otherwise(0) for c in sorted(cuts)), F.lit(0)).cast("int")
    grouped = digests.join(groups.select("same", "first"), "same").select(
        "doc_id", "size", "text_crc32", "first", shard.alias("shard"))
    ranked = assign_dense_key(grouped, "rank", [F.col("first"), F.col("doc_id")])
    # One row per shard.
    opened = F.broadcast(ranked.groupBy("shard").agg(F.min("rank").alias("opened")))
    return ranked.join(opened, "shard").select(
        F.col("doc_id").alias(doc_id), "size", "text_crc32", "shard", (F.col("rank") - F.col("opened")).alias("slot"))
