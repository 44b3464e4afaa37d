"""Data-quality checks over the raw, silver and gold layers.

Row checks return the offending rows so they can be inspected; the two suite
reports turn them into one (table, check, violations, passed) row per check and
keep going after a failing check.  No check writes to the tables it reads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import (
    as_date_literal, decode_crm_gender, decode_erp_gender, decode_marital_status,
    decode_product_line, match_key, normalize_country, repaired_price, repaired_sales,
    strip_prefix,
)
from ridgeline.operators.joins import text_key_join
from ridgeline.operators.quality import (
    check_row, column_profile, count_check, duplicate_groups, duplicate_row_counts,
    untrimmed_values, union_all, value_mapping,
)
from ridgeline.plans.gold import Gold, gold_from_source
from ridgeline.plans.silver import silver_from_source
from ridgeline.schemas import DEFAULT_AS_OF, GOLD_COLUMNS, SOURCE_TABLES
from ridgeline.sources.tables import read_sources, read_table

# ---------------------------------------------------------------- row checks


def customer_id_duplicates(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or held by more than one row."""
    return duplicate_groups(customers, "cst_id").select(
        F.col("cst_id").cast("long"), F.col("row_count").cast("long"))


def product_id_duplicates(products: DataFrame) -> DataFrame:
    """Product version ids that are NULL or held by more than one row."""
    return duplicate_groups(products, "prd_id").select(
        F.col("prd_id").cast("long"), F.col("row_count").cast("long"))


# Text columns whose values must carry no outer spaces.
UNTRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def untrimmed_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values with a leading or trailing space in the name and category columns."""
    return union_all([untrimmed_values(tables[t], t, cols) for t, cols in UNTRIMMED_COLUMNS.items()])


def product_cost_problems(products: DataFrame) -> DataFrame:
    """Product versions whose cost is missing or negative."""
    return products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select(
        "prd_id", "prd_key", "prd_cost")


def product_date_order(products: DataFrame) -> DataFrame:
    """Cleansed product versions whose validity ends before it starts."""
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


def _sales_date_disorder() -> Column:
    order = F.col("sls_order_dt")
    return F.coalesce(order > F.col("sls_ship_dt"), F.lit(False)) | F.coalesce(
        order > F.col("sls_due_dt"), F.lit(False))


def sales_date_order(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines ordered after they shipped or fell due."""
    return sales.where(_sales_date_disorder()).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _measures_inconsistent() -> Column:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    sl, ql, pl = s.cast("long"), q.cast("long"), p.cast("long")

    def div(a: Column, b: Column) -> Column:
        return F.call_function("div", a, F.nullif(b, F.lit(0)))

    missing = s.isNull() | q.isNull() | p.isNull()
    non_positive = (s <= 0) | (q <= 0) | (p <= 0)
    product = sl != ql * pl
    qty_quotient = F.coalesce(ql != div(sl, pl), F.lit(False))
    price_quotient = F.coalesce(pl != div(sl, ql), F.lit(False))
    return missing | F.coalesce(non_positive | product | qty_quotient | price_quotient, F.lit(False))


def sales_measures(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines with missing, non-positive or inconsistent measures."""
    return sales.where(_measures_inconsistent()).select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")


def future_birthdates(demographics: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographic rows born after the run date."""
    return demographics.where(F.col("bdate") > as_date_literal(as_of)).select("cid", "bdate")


def _erp_clean_id(table: str, cid: Column) -> Column:
    return strip_prefix(cid, "NAS") if table == "erp_cust_az12" else cid


def erp_ids_matching_crm(demographics: DataFrame, customers: DataFrame) -> DataFrame:
    """Demographic ids that, with one more 'NAS' removed, are CRM customer numbers."""
    ids = demographics.select(_erp_clean_id("erp_cust_az12", F.col("cid")).alias("cid"))
    keys = customers.select(F.col("cst_key").alias("_crm_key"))
    return text_key_join(ids, keys, "cid", "_crm_key", "left_semi")


def erp_ids_missing_from_crm(demographics: DataFrame, locations: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """ERP demographic and location rows whose cleansed id is no CRM customer number."""
    keys = customers.select(F.col("cst_key").alias("_crm_key"))
    parts = []
    for table, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        ids = df.select(F.lit(table).alias("table_name"), F.col("cid").alias("silver_cid"),
                        _erp_clean_id(table, F.col("cid")).alias("clean_id"))
        parts.append(text_key_join(ids, keys, "clean_id", "_crm_key", "left_anti"))
    return union_all(parts)


def products_missing_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleansed product versions whose category id is not in the category table."""
    cats = categories.select(F.col("id").alias("_cat_id"))
    return text_key_join(products, cats, "cat_id", "_cat_id", "left_anti").select(
        "prd_id", "cat_id", "prd_key")


def country_mapping_audit(locations: DataFrame) -> DataFrame:
    """Each distinct raw country beside its standard name, sorted by the standard name."""
    counts = locations.groupBy(F.col("cntry").alias("cntry_old")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.select("cntry_old", normalize_country(F.col("cntry_old")).alias("cntry_new"),
                         "row_count").orderBy("cntry_new", F.col("cntry_old").asc_nulls_first())


def profile_code_domains(raw: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw code with the value silver turns it into."""
    return union_all([
        value_mapping(raw["crm_cust_info"], "crm_cust_info", "cst_marital_status", decode_marital_status),
        value_mapping(raw["crm_cust_info"], "crm_cust_info", "cst_gndr", decode_crm_gender),
        value_mapping(raw["crm_prd_info"], "crm_prd_info", "prd_line", decode_product_line),
        value_mapping(raw["erp_cust_az12"], "erp_cust_az12", "gen", decode_erp_gender),
        value_mapping(raw["erp_px_cat_g1v2"], "erp_px_cat_g1v2", "maintenance", lambda c: c),
    ])


def profile_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values and blank strings of every source column."""
    return union_all([column_profile(raw[t], t) for t in SOURCE_TABLES])


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that repeat another row exactly, per table."""
    return union_all([duplicate_row_counts(df, name) for name, df in tables.items()])


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """Sales lines whose amount or price cleansing changed, raw beside repaired.

    Silver sales is a row-wise projection of the raw lines, so each pair is
    formed in the same projection, without a join.
    """
    new_sales = repaired_sales("sls_sales", "sls_quantity", "sls_price")
    new_price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    paired = raw_sales.select(
        "sls_ord_num", "sls_prd_key", F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("raw_quantity"), F.col("sls_price").alias("raw_price"),
        new_sales.alias("new_sales"), new_price.alias("new_price"))
    sales_changed = ~F.col("raw_sales").eqNullSafe(F.col("new_sales"))
    price_changed = ~F.col("raw_price").eqNullSafe(F.col("new_price"))
    repair = (F.when(sales_changed & price_changed, F.lit("both"))
              .when(sales_changed, F.lit("sales")).otherwise(F.lit("price")))
    return paired.where(sales_changed | price_changed).withColumn("repair", repair)


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree, one row per matched pair."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), F.col("gen").alias("erp_gender"))
    pairs = text_key_join(customers, demo, "cst_key", "_demo_cid", "inner")
    return pairs.where((F.col("cst_gndr") != "N/A") & (F.col("erp_gender") != "N/A")
                       & (F.col("cst_gndr") != F.col("erp_gender"))).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_gndr").alias("crm_gender"), "erp_gender")


def business_key_fanout(silver: dict[str, DataFrame]) -> DataFrame:
    """Lookup keys held by more than one row, which multiply rows in gold joins."""
    lookups = {
        "erp_cust_az12": silver["erp_cust_az12"].select(F.col("cid").alias("k")),
        "erp_loc_a101": silver["erp_loc_a101"].select(F.col("cid").alias("k")),
        "erp_px_cat_g1v2": silver["erp_px_cat_g1v2"].select(F.col("id").alias("k")),
        "crm_cust_info": silver["crm_cust_info"].select(F.col("cst_key").alias("k")),
        "crm_prd_info": silver["crm_prd_info"].where(F.col("prd_end_dt").isNull())
        .select(F.col("prd_key").alias("k")),
    }
    parts = []
    for name, keys in lookups.items():
        normalized = keys.select(match_key("k").alias("business_key")).where(
            F.col("business_key").isNotNull())
        counts = normalized.groupBy("business_key").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        parts.append(counts.where(F.col("row_count") > 1).select(
            F.lit(name).alias("lookup"), "business_key", "row_count"))
    return union_all(parts)


# ---------------------------------------------------------------- gold checks


def gold_not_empty(gold: Gold) -> DataFrame:
    """Whether each gold object holds at least one row (reads at most one row each)."""
    return union_all([df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))
                      .select(F.lit(name).alias("object_name"), "has_rows")
                      for name, df in gold.objects().items()])


def null_surrogate_keys(gold: Gold) -> DataFrame:
    """NULL surrogate keys in both dimensions and in the fact's two key columns."""
    def row(obj: str, col: str, n: Column) -> list[Column]:
        v = F.coalesce(n.cast("long"), F.lit(0))
        return [F.lit(obj).alias("object_name"), F.lit(col).alias("column_name"),
                v.alias("null_count"), (v == 0).alias("passed")]

    dims = [gold.dim_customers.agg(*row("dim_customers", "customer_key", F.count_if(F.col("customer_key").isNull()))),
            gold.dim_products.agg(*row("dim_products", "product_key", F.count_if(F.col("product_key").isNull())))]
    fact_counts = gold.fact_sales.agg(
        F.count_if(F.col("product_key").isNull()).alias("p"),
        F.count_if(F.col("customer_key").isNull()).alias("c"))
    facts = [fact_counts.select(*row("fact_sales", "product_key", F.col("p"))),
             fact_counts.select(*row("fact_sales", "customer_key", F.col("c")))]
    return union_all(dims + facts)


def _with_dimension_keys(gold: Gold) -> DataFrame:
    """The fact with the dimension keys that its own keys find: ``_pk`` and ``_ck``, NULL for none."""
    prod = gold.dim_products.select(F.col("product_key").alias("_pk")).distinct()
    cust = gold.dim_customers.select(F.col("customer_key").alias("_ck")).distinct()
    return (gold.fact_sales.join(prod, F.col("product_key") == F.col("_pk"), "left")
            .join(cust, F.col("customer_key") == F.col("_ck"), "left"))


def fact_orphan_keys(gold: Gold) -> DataFrame:
    """Fact rows whose product or customer key finds no dimension row."""
    linked = _with_dimension_keys(gold)
    no_product, no_customer = F.col("_pk").isNull(), F.col("_ck").isNull()
    missing = (F.when(no_product & no_customer, F.lit("both"))
               .when(no_product, F.lit("product")).otherwise(F.lit("customer")))
    return linked.where(no_product | no_customer).select(
        "order_number", "order_date", "sales_amount", missing.alias("missing"))


# ---------------------------------------------------------------- suites


def silver_quality_report(silver: dict[str, DataFrame], as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The silver check suite: one row per (table, check); every check always runs.

    Row predicates over one table are counted together in a single aggregation.
    """
    cust, prod, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    demo, loc, cats = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    untrimmed = untrimmed_text({"crm_cust_info": cust, "crm_prd_info": prod, "erp_px_cat_g1v2": cats})
    untrimmed_counts = {t: untrimmed.where(F.col("table_name") == t) for t in UNTRIMMED_COLUMNS}
    missing = erp_ids_missing_from_crm(demo, loc, cust)
    prod_rows = prod.agg(
        *[F.count_if(c).alias(n) for n, c in (
            ("cost", F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
            ("dates", F.col("prd_end_dt") < F.col("prd_start_dt")))])
    sales_rows = sales.agg(F.count_if(_sales_date_disorder()).alias("dates"),
                           F.count_if(_measures_inconsistent()).alias("measures"))
    frames = [
        count_check(customer_id_duplicates(cust), "crm_cust_info", "check_customer_id_duplicates"),
        count_check(untrimmed_counts["crm_cust_info"], "crm_cust_info", "check_untrimmed_text"),
        count_check(product_id_duplicates(prod), "crm_prd_info", "check_product_id_duplicates"),
        count_check(untrimmed_counts["crm_prd_info"], "crm_prd_info", "check_untrimmed_text"),
        prod_rows.select(*check_row("crm_prd_info", "check_product_cost", F.col("cost"))),
        prod_rows.select(*check_row("crm_prd_info", "check_product_date_order", F.col("dates"))),
        count_check(products_missing_category(prod, cats), "crm_prd_info", "products_missing_category"),
        sales_rows.select(*check_row("crm_sales_details", "check_sales_date_order", F.col("dates"))),
        sales_rows.select(*check_row("crm_sales_details", "check_sales_measures", F.col("measures"))),
        count_check(future_birthdates(demo, as_of), "erp_cust_az12", "check_future_birthdates"),
        count_check(missing.where(F.col("table_name") == "erp_cust_az12"), "erp_cust_az12",
                    "erp_ids_missing_from_crm"),
        count_check(missing.where(F.col("table_name") == "erp_loc_a101"), "erp_loc_a101",
                    "erp_ids_missing_from_crm"),
        count_check(untrimmed_counts["erp_px_cat_g1v2"], "erp_px_cat_g1v2", "check_untrimmed_text"),
    ]
    return union_all(frames)


def gold_quality_report(spark: SparkSession, gold: Gold, names: dict[str, str] | None = None) -> DataFrame:
    """The gold check suite over published objects; every check always runs.

    ``names`` maps each gold object to the name it was published under.
    """
    names = names or {n: n for n in GOLD_COLUMNS}
    rows = F.count(F.lit(1))
    no_product, no_customer = F.count_if(F.col("product_key").isNull()), F.count_if(F.col("customer_key").isNull())
    # One aggregation per object; the fact is read once, beside its dimensions' keys.
    totals = {
        "dim_customers": gold.dim_customers.agg(rows.alias("rows"), no_customer.alias("null_keys")),
        "dim_products": gold.dim_products.agg(rows.alias("rows"), no_product.alias("null_keys")),
        "fact_sales": _with_dimension_keys(gold).agg(
            rows.alias("rows"), (no_product + no_customer).alias("null_keys"),
            F.count_if(F.col("_pk").isNull()).alias("orphan_product"),
            F.count_if(F.col("_ck").isNull()).alias("orphan_customer")),
    }
    frames = []
    for obj, df in gold.objects().items():
        checks = {
            "exists": F.lit(0 if spark.catalog.tableExists(names[obj]) else 1),
            "columns": F.lit(len(set(GOLD_COLUMNS[obj]) - set(df.columns))),
            "not_empty": F.when(F.col("rows") > 0, 0).otherwise(1),
            **{c: F.col(c) for c in totals[obj].columns if c != "rows"},
        }
        frames.append(totals[obj].select(F.inline(F.array(*[
            F.struct(*check_row(obj, name, violations, "object_name")) for name, violations in checks.items()]))))
    for obj in ("dim_customers", "dim_products"):
        repeated = duplicate_groups(gold.objects()[obj], GOLD_COLUMNS[obj][0], flag_null=False)
        frames.append(count_check(repeated, obj, "duplicate_keys", "object_name"))
    return union_all(frames)


# ---------------------------------------------------------------- jobs over a source folder


def check_customer_id_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated customer ids in the raw customer table."""
    return customer_id_duplicates(read_table(spark, source_dir, "crm_cust_info"))


def check_product_id_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated product version ids in the raw product table."""
    return product_id_duplicates(read_table(spark, source_dir, "crm_prd_info"))


def check_untrimmed_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values with outer spaces in the raw name and category columns."""
    return untrimmed_text({t: read_table(spark, source_dir, t) for t in UNTRIMMED_COLUMNS})


def check_product_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return product_cost_problems(read_table(spark, source_dir, "crm_prd_info"))


def check_product_date_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions that end before they start."""
    return product_date_order(silver_from_source(spark, source_dir, tables=["crm_prd_info"])["crm_prd_info"])


def check_sales_date_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines ordered after shipping or due date."""
    return sales_date_order(silver_from_source(spark, source_dir, tables=["crm_sales_details"])["crm_sales_details"])


def check_sales_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines with bad or inconsistent measures."""
    return sales_measures(silver_from_source(spark, source_dir, tables=["crm_sales_details"])["crm_sales_details"])


def check_future_birthdates_job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw ERP demographics born after the run date."""
    return future_birthdates(read_table(spark, source_dir, "erp_cust_az12"), as_of)


def erp_ids_matching_crm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic ids that match a CRM customer number."""
    s = silver_from_source(spark, source_dir, tables=["erp_cust_az12", "crm_cust_info"])
    return erp_ids_matching_crm(s["erp_cust_az12"], s["crm_cust_info"])


def erp_ids_missing_from_crm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP rows whose id matches no CRM customer number."""
    s = silver_from_source(spark, source_dir, tables=["erp_cust_az12", "erp_loc_a101", "crm_cust_info"])
    return erp_ids_missing_from_crm(s["erp_cust_az12"], s["erp_loc_a101"], s["crm_cust_info"])


def products_missing_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions with an unknown category id."""
    s = silver_from_source(spark, source_dir, tables=["crm_prd_info", "erp_px_cat_g1v2"])
    return products_missing_category(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def country_mapping_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country values beside their standard names."""
    return country_mapping_audit(read_table(spark, source_dir, "erp_loc_a101"))


def profile_code_domains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw codes beside their cleansed values."""
    return profile_code_domains(read_sources(spark, source_dir))


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the six raw tables."""
    return profile_columns(read_sources(spark, source_dir))


def exact_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in the six raw tables and the landing lines."""
    tables = read_sources(spark, source_dir)
    tables["landing_lines"] = read_table(spark, source_dir, "landing_lines")
    return exact_duplicate_rows(tables)


def sales_repair_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines changed by the silver repairs."""
    return sales_repair_audit(read_table(spark, source_dir, "crm_sales_details"))


def crm_erp_gender_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose CRM and ERP genders disagree."""
    s = silver_from_source(spark, source_dir, tables=["crm_cust_info", "erp_cust_az12"])
    return gender_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def business_key_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated lookup keys in silver."""
    return business_key_fanout(silver_from_source(spark, source_dir))


def gold_not_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each gold object has rows."""
    return gold_not_empty(gold_from_source(spark, source_dir))


def null_surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL surrogate keys in gold."""
    return null_surrogate_keys(gold_from_source(spark, source_dir))


def fact_orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without a product or customer."""
    return fact_orphan_keys(gold_from_source(spark, source_dir))
