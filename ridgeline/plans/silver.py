"""Silver layer: each raw source table cleansed into its silver form.

Every builder reads exactly one raw table and is one projection, except
customers (newest row per id, one shuffle on ``cst_id``) and products (validity
ranges, one shuffle on the product key).  ``dwh_create_date`` stamps every row
with the run's single ``as_of`` time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import (
    as_date_literal, as_timestamp_literal, decode_crm_gender, decode_erp_gender,
    decode_marital_status, decode_product_line, match_key, normalize_country, null_after,
    parse_int_date, remove_all, repaired_price, repaired_sales, split_category_id,
    split_product_number, strip_prefix, trim_spaces,
)
from ridgeline.operators.history import latest_per_key, neighbour_in_key
from ridgeline.schemas import DEFAULT_AS_OF, SOURCE_TABLES
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_table
from ridgeline.sources.warehouse import Warehouse


def _stamp(as_of: datetime):
    return as_timestamp_literal(as_of).alias("dwh_create_date")


def silver_customers(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest row per non-NULL ``cst_id``, trimmed names, decoded codes."""
    latest = latest_per_key(raw, ["cst_id"], "cst_create_date",
                            tie_breakers=["cst_key", "cst_firstname", "cst_lastname",
                                          "cst_marital_status", "cst_gndr"])
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        _stamp(as_of),
    )


def silver_products(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Split key, default cost, decoded line and validity dates.

    Versions are chained within the whole raw key (compared ignoring case and
    trailing spaces), so a product number listed under two category codes has
    two histories.  The source's own end date is replaced.
    """
    chained = neighbour_in_key(raw, [match_key("prd_key")],
                               [F.col(c) for c in ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line",
                                                   "prd_end_dt")],
                               F.col("prd_start_dt"), "_next_start")
    end = F.date_sub(F.col("_next_start").cast("date"), 1)
    return chained.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        end.alias("prd_end_dt"),
        _stamp(as_of),
    )


def silver_sales(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed dates and repaired amount and price; no line is dropped.

    Both repairs read the raw values in one projection, never each other's result.
    ``keep`` names extra input columns (such as lineage) passed through in front.
    """
    return raw.select(
        *keep, "sls_ord_num", "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        _stamp(as_of),
    )


def silver_demographics(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Id without its 'NAS' prefix, no future birth date, standard gender words."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_date_literal(as_of)).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
        _stamp(as_of),
    )


def silver_locations(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Id without dashes and standard country names."""
    return raw.select(
        remove_all("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        _stamp(as_of),
    )


def silver_categories(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unchanged copy of the category table."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


def customer_history(raw: DataFrame) -> DataFrame:
    """Every distinct CRM customer row as a dated version, cleansed like silver customers.

    Rows with a NULL id are dropped and exact repeats collapse.  Versions of one
    id are ordered by creation date (NULL first); a version is valid from its
    creation date to the day before the next version's, and the last is current.
    Versions tied on date get an end before their start, like product versions.
    """
    versions = raw.where(F.col("cst_id").isNotNull()).distinct()
    order = [F.col(c) for c in ("cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                                "cst_marital_status", "cst_gndr")]
    # A struct tells a next version without a date from no next version.
    chained = neighbour_in_key(versions, [F.col("cst_id")], order, F.struct("cst_create_date"), "_next")
    return chained.select(
        F.col("cst_id").cast("long").alias("cst_id"), "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("_next.cst_create_date"), 1).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(raw: dict[str, DataFrame], as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six silver tables from the six raw tables, with one ``as_of``."""
    return {name: BUILDERS[name](raw[name], as_of) for name in SOURCE_TABLES}


def silver_from_source(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       tables: Sequence[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """The silver form of ``tables``; no other source table is read."""
    return {name: BUILDERS[name](read_table(spark, source_dir, name), as_of) for name in tables}


def _job(table: str):
    def job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
            warehouse: str | None = None) -> DataFrame:
        rows = BUILDERS[table](read_table(spark, source_dir, table), as_of)
        return Warehouse(spark, warehouse or fresh_folder(spark, "warehouse")).replace("silver", {table: rows})[table]
    job.__name__ = f"{BUILDERS[table].__name__}_job"
    job.__doc__ = (f"{BUILDERS[table].__doc__}\n\nReads ``{table}`` from ``source_dir`` and replaces "
                   "the silver table in ``warehouse`` (a new one when none is given).")
    return job


silver_customers_job = _job("crm_cust_info")
silver_products_job = _job("crm_prd_info")
silver_sales_job = _job("crm_sales_details")
silver_demographics_job = _job("erp_cust_az12")
silver_locations_job = _job("erp_loc_a101")
silver_categories_job = _job("erp_px_cat_g1v2")


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of every CRM customer from the raw table in ``source_dir``."""
    return customer_history(read_table(spark, source_dir, "crm_cust_info"))
