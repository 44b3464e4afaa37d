"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys through :func:`assign_dense_key`, which
materialises them; the fact is then keyed against exactly those materialised
dimensions, so fact and dimensions always come from the same build.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import match_key, prefer_known
from ridgeline.operators.joins import sized_lookup, text_key_join
from ridgeline.operators.keys import assign_dense_key
from ridgeline.plans.silver import silver_from_source
from ridgeline.schemas import DEFAULT_AS_OF, GOLD_COLUMNS
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Gold:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def objects(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers enriched with ERP birth date, country and fallback gender, unkeyed.

    ERP rows are matched on the customer number ignoring case and trailing
    spaces; a repeated ERP id gives one row per match, a miss gives NULLs.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    with_demo = text_key_join(customers, demo, "cst_key", "_demo_cid")
    with_loc = text_key_join(with_demo, loc, "cst_key", "_loc_cid")
    return with_loc.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_known("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        "cst_create_date",
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N in ascending ``customer_id`` order."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col("customer_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in GOLD_COLUMNS["dim_customers"][2:]]
    return assign_dense_key(rows, "customer_key", order).select(*GOLD_COLUMNS["dim_customers"])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, unkeyed."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = text_key_join(current, cats, "cat_id", "_cat_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by start date (NULL first), then product number."""
    rows = product_rows(products, categories)
    lead = ["start_date", "product_number"]
    rest = [c for c in GOLD_COLUMNS["dim_products"][1:] if c not in lead]
    order = [F.col(c).asc_nulls_first() for c in lead + rest]
    return assign_dense_key(rows, "product_key", order).select(*GOLD_COLUMNS["dim_products"])


def fact_sales(sales: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Every cleansed sale with the surrogate keys of its current product and customer.

    Each lookup is a left join, so a miss keeps the sale with a NULL key and a
    repeated business key gives one row per match.  Products are few beside their sales,
    so they go to the sales (see :func:`sized_lookup`).  Spark broadcasts customers when
    their measured bytes allow; otherwise that lookup is a shuffle join, where adaptive
    execution splits partitions skewed by hot or NULL keys.
    """
    prod = sized_lookup(products_dim.select("product_key", match_key("product_number").alias("_pkey")))
    cust = customers_dim.select("customer_key", F.col("customer_id").alias("_cid"))
    s = sales.withColumn("_skey", match_key("sls_prd_key"))
    joined = (s.join(prod, F.col("_skey") == F.col("_pkey"), "left")
              .join(cust, F.col("sls_cust_id") == F.col("_cid"), "left"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def build_gold(silver: dict[str, DataFrame]) -> Gold:
    """Both dimensions (materialised with their keys) and the fact keyed against them."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return Gold(customers, products, fact)


def fact_sales_point_in_time(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale linked to the product versions valid on its order date.

    A version matches when its shortened key equals the sale's product key
    (ignoring case and trailing spaces), it started on or before the order date
    and has not ended before it.  NULL dates never match; a sale without a match
    is kept once with NULL version columns.  A task holds its versions in memory and
    passes the sales by them unsorted, however many of them one product has.
    """
    versions = products.select(
        match_key("prd_key").alias("_vkey"), "prd_id", "cat_id", "prd_cost",
        F.col("prd_start_dt").alias("_vstart"), F.col("prd_end_dt").alias("_vend"))
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales",
                     match_key("sls_prd_key").alias("_skey"))
    cond = ((F.col("_skey") == F.col("_vkey"))
            & (F.col("_vstart") <= F.col("sls_order_dt"))
            & (F.col("_vend").isNull() | (F.col("_vend") >= F.col("sls_order_dt"))))
    return s.join(versions.hint("shuffle_hash"), cond, "left").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "prd_id", "cat_id", "prd_cost")


def gold_from_source(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> Gold:
    return build_gold(silver_from_source(spark, source_dir, as_of))


def _published(spark: SparkSession, warehouse: str | None, objects: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store gold objects in ``warehouse`` (a new one when none is given) and switch to them together."""
    return Warehouse(spark, warehouse or fresh_folder(spark, "warehouse")).replace("gold", objects)


def dim_customers_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the gold customer dimension from the raw tables and publish it in ``warehouse``."""
    s = silver_from_source(spark, source_dir, tables=["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    rows = dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return _published(spark, warehouse, {"dim_customers": rows})["dim_customers"]


def dim_products_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the gold product dimension from the raw tables and publish it in ``warehouse``."""
    s = silver_from_source(spark, source_dir, tables=["crm_prd_info", "erp_px_cat_g1v2"])
    rows = dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return _published(spark, warehouse, {"dim_products": rows})["dim_products"]


def fact_sales_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build gold from the raw tables, publish fact and dimensions together and return the fact."""
    return _published(spark, warehouse, gold_from_source(spark, source_dir).objects())["fact_sales"]


def fact_sales_point_in_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales linked to the product version valid on their order date."""
    s = silver_from_source(spark, source_dir, tables=["crm_sales_details", "crm_prd_info"])
    return fact_sales_point_in_time(s["crm_sales_details"], s["crm_prd_info"])
