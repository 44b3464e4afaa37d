"""Differences between an extract and the loaded tables, and between raw sales lines and the gold fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import match_key, month_start
from ridgeline.operators.quality import union_all
from ridgeline.plans.gold import Gold, build_gold
from ridgeline.plans.silver import build_silver, silver_sales
from ridgeline.schemas import BRONZE
from ridgeline.sources.landing import accepted_rows, delivery_report
from ridgeline.sources.tables import read_sources, read_table

BUSINESS_KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_key", "crm_sales_details": "sls_ord_num",
                 "erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}


def changed_keys(loaded: DataFrame, extract: DataFrame, table_name: str, key: str) -> DataFrame:
    """Every key whose set of rows differs between two versions of a table.

    Rows and keys are compared exactly, NULL equal to NULL, and repeated rows count once.  ``change`` is 'new' for a
    key without loaded rows, 'missing' for one without rows in the extract and otherwise 'changed'.
    """
    columns = loaded.columns
    sides = loaded.select(*columns, F.lit(True).alias("_old"), F.lit(False).alias("_new")).unionByName(
        extract.select(*columns, F.lit(False).alias("_old"), F.lit(True).alias("_new")))
    # Repeated rows combine before the shuffle; each distinct row then knows the sides that hold it.
    rows = sides.groupBy(*columns).agg(F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new"))
    keys = rows.groupBy(F.col(key).cast("string").alias("business_key")).agg(
        F.count_if(~F.col("_new")).alias("rows_removed"), F.count_if(~F.col("_old")).alias("rows_added"),
        F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new"))
    change = F.when(~F.col("_old"), "new").when(~F.col("_new"), "missing").otherwise("changed")
    return keys.where((F.col("rows_removed") > 0) | (F.col("rows_added") > 0)).select(
        F.lit(table_name).alias("table_name"), "business_key", change.alias("change"), "rows_removed", "rows_added")


def landing_change_report(loaded: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """What a full refresh from landing lines would change in the loaded tables, per business key."""
    return union_all([changed_keys(loaded[t], accepted_rows(lines, t).select(*BRONZE[t].names), t, key)
                      for t, key in BUSINESS_KEYS.items()])


def with_matches(sales: DataFrame, gold: Gold) -> DataFrame:
    """Silver sales with ``product_matches``, ``customer_matches`` and the ``fact_rows`` that each line becomes.

    Matches are the dimension rows that the fact's lookups find.  Each dimension is counted per key first, so no line
    is multiplied here.
    """
    products = gold.dim_products.groupBy(match_key("product_number").alias("_pkey")).agg(
        F.count(F.lit(1)).alias("product_matches"))
    customers = gold.dim_customers.groupBy(F.col("customer_id").alias("_ckey")).agg(
        F.count(F.lit(1)).alias("customer_matches"))
    joined = (sales.withColumn("_skey", match_key("sls_prd_key"))
              .join(products, F.col("_skey") == F.col("_pkey"), "left")
              .join(customers, F.col("sls_cust_id") == F.col("_ckey"), "left")
              .na.fill(0, ["product_matches", "customer_matches"]))
    return joined.withColumn("fact_rows", F.greatest("product_matches", F.lit(1)) * F.greatest("customer_matches", F.lit(1)))


def order_line_fanout_audit(sales: DataFrame, gold: Gold) -> DataFrame:
    """Sales lines that become several fact rows, and the revenue counted too often for each."""
    return with_matches(sales, gold).where(F.col("fact_rows") > 1).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "product_matches", "customer_matches", "fact_rows",
        ((F.col("fact_rows") - 1) * F.col("sls_sales")).alias("extra_sales"))


def sales_reconciliation(raw_sales: DataFrame, gold: Gold) -> DataFrame:
    """Revenue from the raw sales lines to the gold fact, per month of the cleansed order date.

    Raw sales, the change made by repairs and the revenue repeated by the fact's lookups add up to gold sales.
    Each raw line carries its cleansed form and its number of fact rows; the gold side is summed from the fact alone,
    so a line lost or repeated on the way shows as a difference.
    """
    lines = with_matches(silver_sales(raw_sales.withColumn("_raw", F.col("sls_sales")), keep=["_raw"]), gold)
    raw, clean = F.coalesce("_raw", F.lit(0)).cast("long"), F.coalesce("sls_sales", F.lit(0)).cast("long")
    source = lines.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("source_lines"), F.sum(raw).alias("source_sales"), F.sum(clean - raw).alias("repair_change"),
        F.sum((F.col("fact_rows") - 1) * clean).alias("fanout_change"))
    amount = F.coalesce("sales_amount", F.lit(0)).cast("long")
    unlinked = F.col("product_key").isNull() | F.col("customer_key").isNull()
    fact = gold.fact_sales.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum(amount).alias("gold_sales"),
        F.sum(F.when(unlinked, amount).otherwise(0)).alias("unlinked_sales"))
    sums = ["source_lines", "source_sales", "repair_change", "fanout_change", "gold_rows", "gold_sales", "unlinked_sales"]
    return source.unionByName(fact, allowMissingColumns=True).groupBy("order_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])


# ---------------------------------------------------------------- jobs over a source folder


def landing_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a full refresh from the landing lines would change in the raw tables, per business key."""
    return landing_change_report(read_sources(spark, source_dir), read_table(spark, source_dir, "landing_lines"))


def landing_delivery_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every source delivered all its landing files with the expected header."""
    return delivery_report(read_table(spark, source_dir, "landing_lines"))


def order_line_fanout_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that become several fact rows, from the raw tables."""
    silver = build_silver(read_sources(spark, source_dir))
    return order_line_fanout_audit(silver["crm_sales_details"], build_gold(silver))


def sales_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue from the raw sales lines to the gold fact per order month, from the raw tables."""
    raw = read_sources(spark, source_dir)
    return sales_reconciliation(raw["crm_sales_details"], build_gold(build_silver(raw)))
