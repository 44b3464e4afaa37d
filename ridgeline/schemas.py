"""Declared table schemas.  Nothing in the warehouse is inferred."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# The run time used when a caller does not pass one.  A fixed value keeps
# reruns reproducible; production runs pass their own load time.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

BRONZE = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

LANDING = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Landing file prefix of each source table; the part after the prefix is an
# extract chunk number.
LANDING_PREFIX = {
    "crm_cust_info": "source_crm/cust_info",
    "crm_prd_info": "source_crm/prd_info",
    "crm_sales_details": "source_crm/sales_details",
    "erp_cust_az12": "source_erp/CUST_AZ12",
    "erp_loc_a101": "source_erp/LOC_A101",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2",
}

# Longest text value any source column may hold.
MAX_TEXT = 50


def _columns(**types: T.DataType) -> T.StructType:
    """The columns of a silver table, which all end in the time of their load."""
    return T.StructType([T.StructField(n, t) for n, t in types.items()] + [T.StructField("dwh_create_date", T.TimestampNTZType())])


_TEXT, _LONG, _INT, _DATE = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

SILVER = {
    "crm_cust_info": _columns(
        cst_id=_LONG, cst_key=_TEXT, cst_firstname=_TEXT, cst_lastname=_TEXT, cst_marital_status=_TEXT, cst_gndr=_TEXT,
        cst_create_date=_DATE),
    "crm_prd_info": _columns(
        prd_id=_LONG, cat_id=_TEXT, prd_key=_TEXT, prd_nm=_TEXT, prd_cost=_INT, prd_line=_TEXT, prd_start_dt=_DATE,
        prd_end_dt=_DATE),
    "crm_sales_details": _columns(
        sls_ord_num=_TEXT, sls_prd_key=_TEXT, sls_cust_id=_LONG, sls_order_dt=_DATE, sls_ship_dt=_DATE, sls_due_dt=_DATE,
        sls_sales=_INT, sls_quantity=_INT, sls_price=_INT),
    "erp_cust_az12": _columns(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    "erp_loc_a101": _columns(cid=_TEXT, cntry=_TEXT),
    "erp_px_cat_g1v2": _columns(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
}

SILVER_COLUMNS = {table: schema.names for table, schema in SILVER.items()}

GOLD_COLUMNS = {
    "dim_customers": ["customer_key", "customer_id", "customer_number", "first_name",
                      "last_name", "country", "marital_status", "gender", "birthdate",
                      "cst_create_date"],
    "dim_products": ["product_key", "product_id", "product_number", "product_name",
                     "category_id", "category", "subcategory", "maintenance", "cost",
                     "product_line", "start_date"],
    "fact_sales": ["order_number", "product_key", "customer_key", "order_date",
                   "shipping_date", "due_date", "sales_amount", "quantity", "price"],
}
