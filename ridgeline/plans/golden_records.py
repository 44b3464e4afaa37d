"""One record per person from repeated customer registrations, with the best known value of every attribute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import match_key
from ridgeline.plans.mining import customer_identity_clusters
from ridgeline.plans.silver import silver_from_source

UNKNOWN = "N/A"


def is_known(value: Column) -> Column:
    """False for NULL, an empty text and the placeholder of the cleansing rules."""
    return value.isNotNull() & ~F.coalesce(value.cast("string").isin("", UNKNOWN), F.lit(False))


def single_known(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """(``_key``, ``out``): the one known value that all rows of a key agree on; keys with several have none."""
    known = rows.where(is_known(F.col(value))).groupBy(match_key(key).alias("_key")).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return known.where(F.col("_lo") == F.col("_hi")).select("_key", F.col("_lo").alias(out))


def customer_golden_records(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                            sales: DataFrame) -> DataFrame:
    """Merge the registrations of each person into one row, with the person's orders and sales.

    Persons are the identity clusters and every customer id outside them.  Each attribute comes from the latest
    registration where it is known (no creation date counts as earliest; ties go to the larger customer id), so a
    newer registration never replaces a known value by an unknown one.
    """
    clusters = customer_identity_clusters(customers, demographics).select(F.col("cst_id").alias("_id"), "cluster_id")
    registrations = (
        customers.join(clusters, F.col("cst_id") == F.col("_id"), "left")
        .withColumn("person_id", F.coalesce("cluster_id", "cst_id"))
        .withColumn("_number", match_key("cst_key"))
        .join(single_known(demographics, "cid", "bdate", "birthdate").withColumnRenamed("_key", "_bkey"),
              F.col("_number") == F.col("_bkey"), "left")
        .join(single_known(locations, "cid", "cntry", "country").withColumnRenamed("_key", "_lkey"),
              F.col("_number") == F.col("_lkey"), "left"))

    def best(column: str) -> Column:
        # Structs compare field by field, and a NULL date is the smallest.
        latest = F.max(F.when(is_known(F.col(column)), F.struct("cst_create_date", "cst_id", column)))
        return latest.getField(column)

    people = registrations.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("registrations"), best("cst_firstname").alias("first_name"),
        best("cst_lastname").alias("last_name"), F.coalesce(best("cst_marital_status"), F.lit(UNKNOWN)).alias("marital_status"),
        F.coalesce(best("cst_gndr"), F.lit(UNKNOWN)).alias("gender"), best("birthdate").alias("birthdate"),
        best("country").alias("country"))
    # Orders shrink to one row per order and customer id before they meet the persons.
    orders = sales.groupBy("sls_cust_id", "sls_ord_num").agg(F.sum("sls_sales").alias("amount"))
    totals = orders.join(registrations.select("cst_id", F.col("person_id").alias("_person")),
                         F.col("sls_cust_id") == F.col("cst_id")).groupBy("_person").agg(
        F.countDistinct("sls_ord_num").alias("total_orders"), F.sum("amount").alias("total_sales"))
    return people.join(totals, F.col("person_id") == F.col("_person"), "left").select(
        *people.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_orders", "total_sales")])


def customer_golden_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person from the raw customer, demographics, location and sales tables."""
    s = silver_from_source(spark, source_dir, tables=["crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details"])
    return customer_golden_records(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], s["crm_sales_details"])
