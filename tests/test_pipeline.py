"""Loads are full refreshes, restartable and idempotent; incremental loads apply once."""

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import gold, pipeline, silver
from ridgeline.sources.landing import accepted_rows
from ridgeline.schemas import GOLD_COLUMNS, SOURCE_TABLES
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_sources, read_table
from ridgeline.sources.warehouse import Warehouse


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_twice_gives_identical_tables(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    first = _rows(pipeline.warehouse_refresh(spark, lines, wh, "a"))
    snapshot = {n: _rows(wh.read("gold", n)) for n in GOLD_COLUMNS}
    again = _rows(pipeline.warehouse_refresh(spark, lines, wh, "a"))
    assert first == again
    second = _rows(pipeline.warehouse_refresh(spark, lines, wh, "b"))
    assert first == second
    assert {n: _rows(wh.read("gold", n)) for n in GOLD_COLUMNS} == snapshot
    assert len(first) == 15


def test_silver_stops_at_failure_and_resumes(spark, small_dir):
    raw = read_sources(spark, small_dir)
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    broken = dict(raw)
    broken["crm_sales_details"] = raw["crm_sales_details"].drop("sls_price")
    with pytest.raises(pipeline.LoadError) as err:
        pipeline.load_silver(spark, broken, wh, "r")
    report = {r.table_name: r.status for r in err.value.report.collect()}
    assert report == {"crm_cust_info": "loaded", "crm_prd_info": "loaded", "crm_sales_details": "failed"}
    assert wh.committed("silver", "crm_cust_info", "r") is not None
    assert wh.committed("silver", "erp_cust_az12", "r") is None
    resumed = {r.table_name: r.rows_written for r in pipeline.load_silver(spark, raw, wh, "r").collect()}
    assert set(resumed) == set(SOURCE_TABLES)
    assert resumed["crm_sales_details"] == raw["crm_sales_details"].count()


def test_customer_upsert_is_idempotent(spark, small_dir):
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    initial = pipeline.silver_customers(read_table(spark, small_dir, "crm_cust_info"))
    path = wh.write("silver", "crm_cust_info", "initial", initial)
    wh.commit([pipeline.Version("silver", "crm_cust_info", "initial", path, initial.count())])
    lines = read_table(spark, small_dir, "landing_lines")
    merged = _rows(pipeline.upsert_customers(spark, wh, lines, "batch-1"))
    assert _rows(pipeline.upsert_customers(spark, wh, lines, "batch-1")) == merged
    ids = [r.cst_id for r in merged]
    assert len(ids) == len(set(ids))
    batch = pipeline.silver_customers(accepted_rows(lines, "crm_cust_info"))
    assert wh.committed("bronze", "crm_cust_info") is None  # a batch is no full extract
    expected_ids = set(r.cst_id for r in initial.collect()) | set(r.cst_id for r in batch.collect())
    assert set(ids) == expected_ids


def test_sales_batches_apply_once(spark, small_dir):
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    pipeline.start_sales_table(spark, wh, read_table(spark, small_dir, "crm_sales_details"))
    lines = read_table(spark, small_dir, "landing_lines")
    once = pipeline.append_sales(spark, wh, lines).count()
    twice = pipeline.append_sales(spark, wh, lines).count()
    accepted = pipeline.parse_table_lines(lines, "crm_sales_details").where(F.col("reason").isNull()).count()
    assert once == twice == read_table(spark, small_dir, "crm_sales_details").count() + accepted
    assert pipeline.read_sales_batches(spark, wh).count() == once
    # A file with rejected lines only is recorded as applied too; the lines are made up for the test.
    bad = spark.createDataFrame([("source_crm/sales_details_990.csv", n, "x") for n in (1, 2)],
                                "file string, line_no bigint, line string")
    assert pipeline.append_sales(spark, wh, bad).count() == once
    assert wh.committed("silver_sales_batches", "crm_sales_details", "source_crm/sales_details_990.csv").row_count == 0
    # A new full load takes the place of the batches before it.
    wh.replace("silver", {"crm_sales_details": pipeline.silver_sales(read_table(spark, small_dir, "crm_sales_details"))})
    assert pipeline.read_sales_batches(spark, wh).count() == once - accepted


def test_silver_and_gold_jobs_replace_their_tables(spark, small_dir):
    root = fresh_folder(spark, "test-wh")
    wh = Warehouse(spark, root)
    assert _rows(silver.silver_locations_job(spark, small_dir, warehouse=root)) == _rows(wh.read("silver", "erp_loc_a101"))
    assert _rows(gold.dim_products_job(spark, small_dir, warehouse=root)) == _rows(wh.read("gold", "dim_products"))


def test_only_the_last_version_of_a_customer_is_current(spark):
    rows = [(1, "a", None), (1, "b", None), (2, "c", None)]
    raw = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_create_date date").selectExpr(
        "cst_id", "cst_key", "'x' cst_firstname", "'y' cst_lastname", "'M' cst_marital_status", "'F' cst_gndr",
        "cst_create_date")
    found = {r.cst_key: r.is_current for r in silver.customer_history(raw).collect()}
    assert found == {"a": False, "b": True, "c": True}
