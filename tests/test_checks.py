"""Each suite check finds a fault planted for it, and reports a clean input as passed."""

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.plans import checks, silver
from ridgeline.plans.gold import Gold
from ridgeline.schemas import BRONZE
from ridgeline.sources.tables import read_sources

D = dt.date


def _report(df):
    return {(r[0], r.check_name): r.violations for r in df.collect()}


def test_gold_suite_finds_planted_faults(spark):
    # Made-up gold objects: customer key 1 held twice, a fact with unknown keys, a missing column.
    cust = spark.createDataFrame([(1, 10, "K", "A", "B", None, "Single", "Male", None, None),
                                  (1, 11, "L", "C", "D", None, "Single", "Male", None, None)],
                                 "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
                                 "last_name string, country string, marital_status string, gender string, "
                                 "birthdate date, cst_create_date date")
    prod = spark.createDataFrame([(1, 5, "P")], "product_key bigint, product_id bigint, product_number string")
    fact = spark.createDataFrame([("SO1", 9, 1, D(2020, 1, 1)), ("SO2", None, 7, D(2020, 1, 2))],
                                 "order_number string, product_key bigint, customer_key bigint, order_date date"
                                 ).withColumn("sales_amount", F.lit(1)).withColumn("shipping_date", F.lit(None).cast("date"))
    cust.createOrReplaceTempView("planted_customers")
    report = _report(checks.gold_quality_report(spark, Gold(cust, prod, fact), names={
        "dim_customers": "planted_customers", "dim_products": "planted_missing_products",
        "fact_sales": "planted_missing_fact"}))
    assert report[("dim_customers", "duplicate_keys")] == 1
    assert report[("dim_customers", "exists")] == 0 and report[("dim_products", "exists")] == 1
    assert report[("dim_products", "columns")] == 8
    assert report[("fact_sales", "orphan_product")] == 2 and report[("fact_sales", "orphan_customer")] == 1
    assert report[("fact_sales", "null_keys")] == 1
    assert len(report) == 16


def test_silver_suite_finds_planted_faults(spark, small_dir):
    raw = read_sources(spark, small_dir)
    clean = silver.build_silver(raw)
    baseline = _report(checks.silver_quality_report(clean))
    # Made-up extra rows: an untrimmed category and a future birth date kept by skipping silver.
    cats = clean["erp_px_cat_g1v2"].unionByName(clean["erp_px_cat_g1v2"].limit(1).withColumn("cat", F.lit(" Bikes")))
    demo = clean["erp_cust_az12"].unionByName(spark.createDataFrame(
        [("CKX", D(2999, 1, 1), "Male")], BRONZE["erp_cust_az12"]).withColumn("dwh_create_date", F.lit(None).cast("timestamp_ntz")))
    planted = _report(checks.silver_quality_report({**clean, "erp_px_cat_g1v2": cats, "erp_cust_az12": demo}))
    assert planted[("erp_px_cat_g1v2", "check_untrimmed_text")] == baseline[("erp_px_cat_g1v2", "check_untrimmed_text")] + 1
    assert baseline[("erp_cust_az12", "check_future_birthdates")] == 0
    assert planted[("erp_cust_az12", "check_future_birthdates")] == 1
    assert planted[("erp_cust_az12", "erp_ids_missing_from_crm")] == baseline[("erp_cust_az12", "erp_ids_missing_from_crm")] + 1
    assert baseline[("crm_cust_info", "check_customer_id_duplicates")] == 0


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_checks_on_made_up_rows(spark):
    products = spark.createDataFrame([(1, "P", 5), (2, "P", -1), (3, "P", None), (4, "P", 0)], "prd_id long, prd_key string, prd_cost int")
    assert {r.prd_id for r in checks.product_cost_problems(products).collect()} == {2, 3}
    demographics = spark.createDataFrame([("nasCK1 ",), ("CK2",), ("CK9",), (None,)], "cid string")
    customers = spark.createDataFrame([("ck1",), ("CK2",), ("CK2",), (None,)], "cst_key string")
    assert sorted(_rows(checks.erp_ids_matching_crm(demographics, customers))) == [("CK1 ",), ("CK2",)]
    versions = spark.createDataFrame([(1, "BK_RD", "P"), (2, "XX_YY", "Q"), (3, None, "R"), (4, "bk_rd ", "S")],
                                     "prd_id long, cat_id string, prd_key string")
    categories = spark.createDataFrame([("BK_RD",), (None,)], "id string")
    assert sorted(_rows(checks.products_missing_category(versions, categories))) == [(2, "XX_YY", "Q"), (3, None, "R")]


def test_mapping_reports_on_made_up_codes(spark):
    locations = spark.createDataFrame([("US",), (" usa",), ("DE",), (None,), ("US",), ("Peru",)], "cntry string")
    # Sorted by the standard name, then by the raw value.
    assert _rows(checks.country_mapping_audit(locations)) == [
        ("DE", "Germany", 1), (None, "N/A", 1), ("Peru", "Peru", 1), (" usa", "United States", 1), ("US", "United States", 2)]


def test_column_profile_on_made_up_rows(spark):
    from ridgeline.operators.quality import column_profile
    table = spark.createDataFrame([(1, "a"), (1, " "), (None, ""), (2, None), (2, "A")], "n int, s string")
    assert sorted(_rows(column_profile(table, "t"))) == [("t", "n", 5, 1, 2, 0), ("t", "s", 5, 1, 4, 2)]


def test_profile_of_code_domains(spark):
    values = {"crm_cust_info": [("M", " f "), ("m", None)], "crm_prd_info": [("R",)], "erp_cust_az12": [("Female",)],
              "erp_px_cat_g1v2": [("yes",)]}
    columns = {"crm_cust_info": "cst_marital_status string, cst_gndr string", "crm_prd_info": "prd_line string",
               "erp_cust_az12": "gen string", "erp_px_cat_g1v2": "maintenance string"}
    found = checks.profile_code_domains({t: spark.createDataFrame(rows, columns[t]) for t, rows in values.items()})
    assert sorted(map(str, _rows(found))) == sorted(map(str, [
        ("crm_cust_info", "cst_marital_status", "M", "Married", 1), ("crm_cust_info", "cst_marital_status", "m", "Married", 1),
        ("crm_cust_info", "cst_gndr", " f ", "Female", 1), ("crm_cust_info", "cst_gndr", None, "N/A", 1),
        ("crm_prd_info", "prd_line", "R", "Road", 1), ("erp_cust_az12", "gen", "Female", "Female", 1),
        ("erp_px_cat_g1v2", "maintenance", "yes", "yes", 1)]))


def test_reports_take_the_run_time(spark, small_dir):
    from datetime import datetime
    early, late = (checks.check_future_birthdates_job(spark, small_dir, datetime(year, 1, 1)).count() for year in (1950, 2020))
    assert early > late > 0
