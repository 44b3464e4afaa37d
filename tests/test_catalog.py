"""Published builds switch as one for every session; declared tables are made anew and enforce their types."""

import threading
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import pipeline
from ridgeline.plans.declared_tables import recreate_warehouse_tables
from ridgeline.schemas import SILVER, SOURCE_TABLES
from ridgeline.sources.catalog import insert_rows, publish_build, recreate_table, stored_columns
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_sources
from ridgeline.sources.warehouse import Warehouse


def _build(spark, number, rows=3):
    folders = {}
    for name in ("shop_a", "shop_b", "shop_c"):
        folders[name] = fresh_folder(spark, name)
        spark.range(rows).select("id", F.lit(number).alias("build")).write.parquet(folders[name])
    return folders


def test_builds_switch_together_for_other_sessions(spark):
    place = fresh_folder(spark, "catalog")
    builds = [_build(spark, n) for n in range(6)]
    publish_build(spark, "b0", builds[0], place, "shop_build")
    other, seen, stop = spark.newSession(), [], threading.Event()

    def read():
        while not stop.is_set():
            r = other.sql("SELECT (SELECT max(build) FROM shop_a) a, (SELECT max(build) FROM shop_b) b, max(build) c FROM shop_c").first()
            seen.append(tuple(r))

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 6):
        publish_build(spark, f"b{n}", builds[n], place, "shop_build")
    stop.set()
    reader.join()
    assert seen and all(a == b == c for a, b, c in seen)
    assert {r.build for r in other.table("shop_b").collect()} == {5}


def test_only_the_current_build_is_read(spark):
    place = fresh_folder(spark, "catalog")
    first, second = _build(spark, 1), _build(spark, 2)
    publish_build(spark, "x", first, place, "shop_build")
    publish_build(spark, "it's", second, place, "shop_build")
    # The pointer has become a constant partition filter, so no other build is even listed.
    plan = spark.table("shop_a")._jdf.queryExecution().executedPlan().toString()
    assert "= it's)" in plan and "ubquery" not in plan
    assert [r.build for r in spark.table("shop_a").select("build").distinct().collect()] == [2]


def test_publishing_replaces_whatever_holds_a_name(spark):
    place = fresh_folder(spark, "catalog")
    spark.range(1).createOrReplaceTempView("shop_a")
    spark.sql("DROP VIEW IF EXISTS shop_b")
    spark.range(7).write.saveAsTable("shop_b")
    publish_build(spark, "n1", _build(spark, 1), place, "shop_build")
    assert spark.table("shop_a").columns == spark.table("shop_b").columns == ["id", "build"]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("shop_b_replaced_")]
    assert [spark.table(name).count() for name in kept] == [7]  # its data is still there
    wider = _build(spark, 2)
    wider["shop_c"] = fresh_folder(spark, "shop_c")
    spark.range(2).selectExpr("id", "2 as build", "'x' as label").write.parquet(wider["shop_c"])
    publish_build(spark, "n2", wider, place, "shop_build")
    assert spark.table("shop_c").columns == ["id", "build", "label"]
    assert spark.table("shop_a").first().build == 2


def test_gold_is_published_to_every_session(spark, small_dir):
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    silver = pipeline.build_silver(read_sources(spark, small_dir))
    counts = {r.object_name: r.row_count for r in pipeline.publish_gold(spark, silver, wh, "g1").collect()}
    other = spark.newSession()
    assert counts == {name: other.table(name).count() for name in ("dim_customers", "dim_products", "fact_sales")}


def test_recreated_tables_hold_declared_columns(spark, small_dir):
    raw = read_sources(spark, small_dir)
    place, at = fresh_folder(spark, "declared"), datetime(2026, 2, 3, 4, 5, 6)
    names = ("test_bronze", "test_silver")
    first = sorted(map(tuple, recreate_warehouse_tables(spark, raw, place, at, names).collect()))
    # Tables left with other columns make no difference to a rerun.
    recreate_table(spark, "test_silver.crm_cust_info", SILVER["erp_loc_a101"], fresh_folder(spark, "other"))
    assert sorted(map(tuple, recreate_warehouse_tables(spark, raw, place, at, names).collect())) == first
    assert {r[1] for r in first} == set(SOURCE_TABLES) and {r[0] for r in first} == {"bronze", "silver"}
    assert ("silver", "crm_sales_details", "sls_order_dt", 4, "DATE", raw["crm_sales_details"].count()) in first
    assert ("bronze", "crm_sales_details", "sls_order_dt", 4, "INT", raw["crm_sales_details"].count()) in first
    stamps = spark.table("test_silver.erp_loc_a101").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [at]


@pytest.mark.parametrize("schema, row", [
    ("id string, cat string", ("1", "y" * 51)), ("id string, n long", ("1", 2**40)), ("id string, n string", ("1", "7"))])
def test_values_that_do_not_fit_fail_the_insert(spark, schema, row):
    from pyspark.sql import types as T
    declared = T.StructType([T.StructField("id", T.StringType()), T.StructField("cat", T.StringType()),
                             T.StructField("n", T.IntegerType())])
    recreate_table(spark, "typed_rows", declared, fresh_folder(spark, "typed"), {"n": "42"})
    insert_rows(spark, "typed_rows", spark.createDataFrame([("a", "b" * 50)], "id string, cat string"))
    with pytest.raises(Exception):
        insert_rows(spark, "typed_rows", spark.createDataFrame([row], schema))
    assert [tuple(r) for r in spark.table("typed_rows").collect()] == [("a", "b" * 50, 42)]
    assert stored_columns(spark, "typed_rows") == [("id", "STRING"), ("cat", "STRING"), ("n", "INT")]
