"""Nearest neighbours of a set of query vectors, by vantage-point trees over shards of the vectors.

Rows are dealt to shards of bounded size by their id, so copies of one vector never gather in a shard.
Each task builds a tree over one shard: a vantage point divides the points into a near and a far half,
again and again, down to small leaves.  The triangle inequality then bounds from below how near a
leaf's points can be to a query.  A leaf is skipped once that bound, times ``relax``, exceeds the
distance of the k-th neighbour found so far.  With ``relax=1`` the result is exact; a larger factor
skips more leaves and may miss neighbours.

Queries meet the shards in blocks of bounded size, and each task returns at most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128  # points below which a stretch of the tree is scanned


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, list[tuple[int, float, float]]]]]:
    """A vantage-point tree: the points' order, in which each leaf is one stretch, and the leaves.

    A leaf is its first and last place in that order and, for each vantage point above it, the range of its
    points' distances from there.
    """
    stretches, leaves, todo = [], [], [(np.arange(len(points)), [])]
    place = 0
    while todo:
        members, path = todo.pop()
        if len(members) <= LEAF:
            stretches.append(members)
            leaves.append((place, place + len(members), [(v, d[members].min(), d[members].max()) for v, d in path]))
            place += len(members)
            continue
        # The point farthest from an arbitrary one spreads the others' distances well.
        start = np.linalg.norm(points[members] - points[members[0]], axis=1)
        vantage = int(members[np.argmax(start)])
        distance = np.full(len(points), np.nan)
        distance[members] = np.linalg.norm(points[members] - points[vantage], axis=1)
        members = members[np.argsort(distance[members], kind="stable")]
        half = len(members) // 2
        todo += [(members[half:], path + [(vantage, distance)]), (members[:half], path + [(vantage, distance)])]
    return np.concatenate(stretches), leaves


def search_tree(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                relax: float) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of ``queries`` to ``points``, and the order of the points in them.

    They are infinite for points with the query's own id and for skipped leaves.
    """
    order, leaves = build_tree(points)
    squares, query_squares = (points ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    vantages = sorted({v for _, _, path in leaves for v, _, _ in path})
    column = {v: i for i, v in enumerate(vantages)}
    to_vantage = np.sqrt(np.maximum(query_squares[:, None] + squares[vantages] - 2 * queries @ points[vantages].T, 0))
    bound = np.zeros((len(leaves), len(queries)))
    for i, (_, _, path) in enumerate(leaves):
        for vantage, nearest, farthest in path:
            d = to_vantage[:, column[vantage]]
            # Bounds are slightly lowered, so that rounding never skips a leaf.
            np.maximum(bound[i], np.maximum(nearest - d, d - farthest) - 1e-6 * (1 + farthest), out=bound[i])
    points, squares, own = points[order], squares[order], query_ids[:, None] == ids[order]
    found = np.full((len(queries), len(points)), np.inf)
    best = np.full((len(queries), k), np.inf)

    def scan(rows: np.ndarray, start: int, end: int) -> None:
        near = np.maximum(query_squares[rows, None] + squares[start:end] - 2 * queries[rows] @ points[start:end].T, 0)
        near[own[rows, start:end]] = np.inf
        found[rows, start:end] = near
        best[rows] = np.partition(np.concatenate((best[rows], near), axis=1), k - 1, axis=1)[:, :k]

    first = np.argmin(bound, axis=0)
    for i, (start, end, _) in enumerate(leaves):
        scan(np.flatnonzero(first == i), start, end)
    for i, (start, end, _) in enumerate(leaves):
        scan(np.flatnonzero((first != i) & (bound[i] * relax <= np.sqrt(best[:, k - 1]))), start, end)
    return found, order


def _nearest_in_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                      relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, distance) of each query's ``k`` nearest points, ties to the smaller id."""
    # Only the smallest ids of a vector with many copies can be among the k nearest (one may be the query's own).
    _, copy = np.unique(points, axis=0, return_inverse=True)
    order = np.lexsort((ids, copy.reshape(-1)))
    ids, points, copy = ids[order], points[order], copy.reshape(-1)[order]
    opens = np.concatenate(([True], copy[1:] != copy[:-1]))
    new_id = opens | np.concatenate(([True], ids[1:] != ids[:-1]))
    place = np.cumsum(new_id) - np.maximum.accumulate(np.where(opens, np.cumsum(new_id), 0))
    ids, points = ids[new_id & (place <= k)], points[new_id & (place <= k)]
    # An id that holds several vectors counts once, so that many more points are needed.
    wanted = min(k + len(ids) - len(np.unique(ids)), len(ids))
    squared, order = search_tree(points, ids, queries, query_ids, wanted, relax)
    ids, points = ids[order], points[order]
    edge = np.partition(squared, wanted - 1, axis=1)[:, wanted - 1:wanted]
    at_edge = np.where(np.isfinite(edge), edge * (1 + 1e-9) + 1e-9, np.finfo(float).max)
    query, point = np.nonzero(squared <= at_edge)
    score = np.sqrt(((queries[query] - points[point]) ** 2).sum(axis=1))
    order = np.lexsort((ids[point], score, query))
    query, found, score = query[order], ids[point][order], score[order]
    _, first = np.unique(np.stack((query, found), axis=1), axis=0, return_index=True)
    first.sort()
    query, found, score = query[first], found[first], score[first]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    top = rank < k
    return query_ids[query[top]], found[top], score[top]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared.

    Vectors that are NULL, empty or zero, or hold a NULL or non-finite component, are left out, as are NULL ids.
    """
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    nonzero = F.exists(embedding, lambda x: x != 0)
    return vectors.where(F.col(vec_id).isNotNull() & finite & nonzero).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
                       vec_id: str = "vec_id", embedding: str = "embedding", shard_rows: int = 8192,
                       block_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the distance, in double precision), with ties to the smaller
    ``vec_id``; fewer than ``k`` rows where there are no more candidates.  Rows with the query's own id are no
    candidates, only vectors of equal length are compared, and unusable vectors take no part (see
    :func:`usable_vectors`).  An id with several vectors counts once, at its nearest.  Other columns are left out.
    A task holds ``shard_rows`` vectors and ``block_rows`` queries; vectors are sent once per block of queries.
    """
    if relax < 1:
        raise ValueError("relax is at least 1")
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    points, asked = usable_vectors(vectors, vec_id, embedding), usable_vectors(queries, vec_id, embedding)
    # Whole numbers spread evenly by their hash, whatever rule the ids follow.
    points = points.select(
        "vec_id", "embedding", F.size("embedding").alias("length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.size("embedding").alias("length"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        found = _nearest_in_shard(
            shard["vec_id"].to_numpy(), _matrix(shard["embedding"], shard.num_rows),
            block["query_id"].to_numpy(), _matrix(block["query"], block.num_rows), k, relax)
        return pa.table(list(found), schema=schema)

    keys = ["shard", "block", "length"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    nearest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
