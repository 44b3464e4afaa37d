"""Dense surrogate keys equal a global row_number under any partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators.keys import assign_dense_key
from ridgeline.operators.ranking import top_k_with_ties


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_key_matches_global_numbering(spark, parts):
    rows = [(i % 7 if i % 11 else None, f"n{i % 5}", i) for i in range(500)] + [(1, "n1", 3)] * 4
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    keyed = assign_dense_key(df, "k", order, num_partitions=parts)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(keyed.collect()) == sorted(expected.select("k", "a", "b", "c").collect())
    assert [r.k for r in keyed.orderBy("k").collect()] == list(range(1, 505))


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([50, 40, 40, 30, 30, 30, 20, 10, None])], "id int, v int")
    top = {(r.id, r.rank) for r in top_k_with_ties(df, "v", 3).collect()}
    assert top == {(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)} - {(3, 4), (4, 4), (5, 4)}
    top4 = {r.rank for r in top_k_with_ties(df, "v", 4).collect()}
    assert top4 == {1, 2, 4}
    bottom = {(r.id, r.rank) for r in top_k_with_ties(df, "v", 2, descending=False).collect()}
    assert bottom == {(7, 1), (6, 2)}


def test_neighbours_survive_a_hot_key(spark):
    from ridgeline.operators.history import neighbour_in_key
    # Made-up rows: one key holds most of them, and one order value repeats.
    rows = [(k, i, i * 10) for k in ("hot", None) for i in range(300)] + [("cold", i, i) for i in range(5)] + [("hot", 7, 70)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(4)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for offset in (1, -1):
            within = Window.partitionBy("k").orderBy("o", "v")
            plain = df.withColumn("n", (F.lead if offset == 1 else F.lag)("v").over(within))
            split = neighbour_in_key(df, [F.col("k")], [F.col("o")], F.col("v"), "n", offset)
            assert sorted(map(str, plain.collect())) == sorted(map(str, split.collect()))
            assert split.where(F.col("n").isNull()).count() == 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_components_settle_quickly_on_a_long_chain(spark):
    from ridgeline.operators.graph import connected_components
    # Made-up chain 0-1-2-...-299: node i shares group i with node i + 1, plus a separate pair.
    rows = [(i, f"g{i}") for i in range(299)] + [(i + 1, f"g{i}") for i in range(299)] + [(1000, "x"), (1001, "x")]
    comps = connected_components(spark.createDataFrame(rows, "node long, group string"))
    labels = {r.node: r.component for r in comps.collect()}
    assert all(labels[i] == 0 for i in range(300)) and labels[1000] == labels[1001] == 1000
