"""Plan shape: no Python in the hot path, no shuffle where none is needed, pruned scans."""

import datetime as dt
import re

import pytest

from ridgeline.operators import joins
from ridgeline.plans import gold, pipeline, reports, silver


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    return _plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large for Spark to broadcast on its own."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_silver_projections_do_not_shuffle(spark, small_dir):
    tables = ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
    for rows in silver.silver_from_source(spark, small_dir, tables=tables).values():
        plan = _plan(rows)
        assert "Exchange" not in plan and "Python" not in plan


def test_newest_customer_row_is_limited_before_the_shuffle(spark, small_dir):
    rows = silver.silver_from_source(spark, small_dir, tables=["crm_cust_info"])["crm_cust_info"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange:], "a partial limit should run below the exchange"


def test_fact_broadcasts_small_dimensions(spark, small_dir):
    plan = _plan(gold.gold_from_source(spark, small_dir).fact_sales)
    assert plan.count("BroadcastHashJoin") >= 2 and "Python" not in plan


def test_sales_are_not_shuffled_for_products(spark, small_dir, large_tables, monkeypatch):
    silver_tables = silver.silver_from_source(spark, small_dir)
    dims = gold.build_gold(silver_tables)
    fact = gold.fact_sales(silver_tables["crm_sales_details"], dims.dim_products, dims.dim_customers)
    assert _final_plan(fact).count("SortMergeJoin") == 1, "only customers need a shuffle join"
    # Products beyond the bound are joined by a shuffle, with the same rows.
    monkeypatch.setattr(joins, "LOOKUP_BYTES", 0)
    shuffled = gold.fact_sales(silver_tables["crm_sales_details"], dims.dim_products, dims.dim_customers)
    assert _final_plan(shuffled).count("SortMergeJoin") == 2
    assert fact.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(fact).isEmpty()


def test_described_sales_are_shuffled_for_customers_only(spark, large_tables):
    day = dt.date(2025, 1, 1)
    star = gold.Gold(
        spark.createDataFrame([(1, 10, "Italy")], "customer_key long, customer_id long, country string"),
        spark.createDataFrame([(1, "P-1", "Bikes"), (2, "P-2", None)], "product_key long, product_number string, category string"),
        spark.createDataFrame([("a", 1, 1, day, 5, 1, 5), ("b", None, 1, day, 6, 1, 6), ("c", 2, None, None, 7, 1, 7)],
                              "order_number string, product_key long, customer_key long, order_date date, sales_amount int, "
                              "quantity int, price int"))
    found = pipeline.described_sales(star)
    assert sorted(map(tuple, found.collect())) == [
        ("a", day, 5, 1, 5, "P-1", "Bikes", 10, "Italy"), ("b", day, 6, 1, 6, None, None, 10, "Italy"),
        ("c", None, 7, 1, 7, "P-2", None, None, None)]
    assert _final_plan(found).count("SortMergeJoin") == 1


def test_sales_are_matched_with_versions_unsorted(spark, small_dir, large_tables):
    plan = _final_plan(gold.fact_sales_point_in_time_job(spark, small_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_dimensions_never_pass_through_one_partition(spark, small_dir):
    s = silver.silver_from_source(spark, small_dir)
    for rows in (gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
                 gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])):
        assert "SinglePartition" not in _plan(rows)


def test_report_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.order_fulfilment_times_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>"]


def test_order_summary_shuffles_lines_once(spark):
    fact = spark.createDataFrame([("a", None, 1, 5, 1), ("a", None, 1, 5, 2), ("a", None, 2, None, 1), ("b", None, None, 3, 1)],
                                 "order_number string, order_date date, product_key long, sales_amount int, quantity int")
    found = reports.order_summary(fact)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in found.collect()} == {("a", None, 3, 10, 4, 2), ("b", None, 1, 3, 1, 0)}
