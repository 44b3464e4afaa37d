"""Business reports over the gold star schema.

Reports aggregate the fact first (partial aggregation before every shuffle) and
join dimension attributes to the aggregated rows, so the large fact is never
shuffled to reach a dimension.  Top-k reports use a distributed top-k instead of
a global window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions import (
    age_band, as_date_literal, month_start, months_between_calendar, whole_years,
)
from ridgeline.operators.history import neighbour_in_key
from ridgeline.operators.ranking import top_k_with_ties
from ridgeline.plans.gold import Gold, gold_from_source
from ridgeline.plans.silver import silver_from_source
from ridgeline.schemas import DEFAULT_AS_OF


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c)).cast("long")


def _purchases(fact: DataFrame, key: str) -> DataFrame:
    return fact.where(F.col(key).isNotNull() & F.col("order_date").isNotNull())


# Cost bands of current products: (label, lowest cost, highest cost), bounds inclusive.
COST_BANDS = [("Below 100", None, 99), ("100-500", 100, 500), ("500-1000", 501, 1000),
              ("Above 1000", 1001, None)]


def product_cost_segments(dim_products: DataFrame) -> DataFrame:
    """Current products per cost band."""
    cost = F.col("cost")
    band = None
    for label, low, high in COST_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (cost >= low)
        if high is not None:
            cond = cond & (cost <= high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit("Above 1000"))
    return dim_products.groupBy(band.alias("cost_range")).agg(
        F.count(F.lit(1)).cast("long").alias("product_count"))


def _segment(lifespan: Column, spending: Column) -> Column:
    return (F.when((lifespan >= 12) & (spending > 5000), F.lit("VIP"))
            .when(lifespan >= 12, F.lit("Regular")).otherwise(F.lit("New")))


def customer_history(fact: DataFrame) -> DataFrame:
    """Per purchasing customer: first and last order, orders, sales, quantity, products."""
    return _purchases(fact, "customer_key").groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_number").cast("long").alias("total_orders"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("product_key").cast("long").alias("total_products"),
    ).withColumn("lifespan", months_between_calendar("first_order_date", "last_order_date"))


def customer_spending_segments(fact: DataFrame) -> DataFrame:
    """Customers per VIP / Regular / New segment."""
    per_customer = _purchases(fact, "customer_key").groupBy("customer_key").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("spending"),
        months_between_calendar(F.min("order_date"), F.max("order_date")).alias("lifespan"))
    return per_customer.groupBy(_segment(F.col("lifespan"), F.col("spending")).alias("customer_segment")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"))


def customer_report(gold: Gold, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per purchasing customer with demographics, segment, recency and totals."""
    on = as_date_literal(as_of)
    hist = customer_history(gold.fact_sales)
    dim = gold.dim_customers.select("customer_key", "customer_number", "first_name",
                                    "last_name", "birthdate")
    joined = hist.join(dim, "customer_key", "left")
    age = whole_years("birthdate", on)
    total = F.col("total_sales")
    return joined.select(
        "customer_key", "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        age.alias("age"), age_band(age).alias("age_group"),
        _segment(F.col("lifespan"), F.coalesce(total, F.lit(0))).alias("customer_segment"),
        "last_order_date",
        months_between_calendar("last_order_date", on).alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_products", "lifespan",
        F.try_divide(total.cast("double"), F.col("total_orders")).alias("avg_order_value"),
        F.when(F.col("lifespan") == 0, total.cast("double"))
        .otherwise(F.try_divide(total.cast("double"), F.col("lifespan"))).alias("avg_monthly_spend"),
    )


def product_report(gold: Gold, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per sold product with attributes, segment, recency and totals."""
    on = as_date_literal(as_of)
    q, s = F.col("quantity"), F.col("sales_amount")
    per_product = _purchases(gold.fact_sales, "product_key").groupBy("product_key").agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_sale_date"),
        F.countDistinct("order_number").cast("long").alias("total_orders"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("customer_key").cast("long").alias("total_customers"),
        F.avg(F.when((q > 0) & s.isNotNull(), s.cast("double") / q)).alias("avg_selling_price"),
    ).withColumn("lifespan", months_between_calendar("_first", "last_sale_date"))
    dim = gold.dim_products.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = per_product.join(dim, "product_key", "left")
    total = F.col("total_sales")
    segment = (F.when(total > 50000, F.lit("High-Performer"))
               .when(total >= 10000, F.lit("Mid-Range")).otherwise(F.lit("Low-Performer")))
    return joined.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        months_between_calendar("last_sale_date", on).alias("recency"), "lifespan",
        segment.alias("product_segment"), "total_orders", "total_sales", "total_quantity",
        "total_customers", "avg_selling_price",
        F.try_divide(total.cast("double"), F.col("total_orders")).alias("avg_order_revenue"),
        F.when(F.col("lifespan") == 0, total.cast("double"))
        .otherwise(F.try_divide(total.cast("double"), F.col("lifespan"))).alias("avg_monthly_revenue"),
    )


def customer_age_bands(dim_customers: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension rows per age band on ``as_of``."""
    band = age_band(whole_years("birthdate", as_date_literal(as_of)))
    return dim_customers.groupBy(band.alias("age_group")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"))


def order_fulfilment_times(sales: DataFrame) -> DataFrame:
    """Per order year: lines, mean days to ship and to due date, late-shipment share."""
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    both = ship.isNotNull() & due.isNotNull()
    return sales.where(order.isNotNull()).groupBy(F.year(order).alias("order_year")).agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.avg(F.datediff(ship, order)).alias("avg_days_to_ship"),
        F.avg(F.datediff(due, order)).alias("avg_days_to_due"),
        F.avg(F.when(both, F.when(ship > due, 1.0).otherwise(0.0))).alias("late_share"),
    )


def late_shipments(fact: DataFrame) -> DataFrame:
    """Fact rows shipped after their due date, with days late."""
    return fact.where(F.col("shipping_date") > F.col("due_date")).select(
        "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
        F.datediff("shipping_date", "due_date").alias("days_late"))


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers counted in the month of their first order."""
    first = _purchases(fact, "customer_key").groupBy("customer_key").agg(
        month_start(F.min("order_date")).alias("first_order_month"))
    return first.groupBy("first_order_month").agg(F.count(F.lit(1)).cast("long").alias("new_customers"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month."""
    active = _purchases(fact, "customer_key").select(
        "customer_key", month_start("order_date").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    with_cohort = active.withColumn("cohort_month", cohort).withColumn(
        "months_since", months_between_calendar("cohort_month", "month"))
    counts = with_cohort.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"))


def orders_per_customer_distribution(fact: DataFrame) -> DataFrame:
    """How many purchasing customers placed each number of distinct orders."""
    per_customer = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.countDistinct("order_number").cast("long").alias("orders_per_customer"))
    return per_customer.groupBy("orders_per_customer").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"))


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order: date, lines, revenue, quantity and distinct products.

    An order has few products, so they are gathered: a distinct count would shuffle all lines twice.
    """
    return fact.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.size(F.collect_set("product_key")).cast("long").alias("product_count"))


def customer_demographics_pivot(dim_customers: DataFrame) -> DataFrame:
    """Customer rows per country, pivoted by gender."""
    g = F.col("gender")
    return dim_customers.groupBy("country").agg(
        F.count_if(g == "Male").cast("long").alias("male"),
        F.count_if(g == "Female").cast("long").alias("female"),
        F.count_if(g.isNull() | ~g.isin("Male", "Female")).cast("long").alias("other"),
        F.count(F.lit(1)).cast("long").alias("total"))


def _with_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    dim = dim_customers.select("customer_key", "country")
    return fact.join(dim, "customer_key", "left")


def _with_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    dim = dim_products.select("product_key", "category", "subcategory")
    return fact.join(dim, "product_key", "left")


def sales_rollup_year_country_category(gold: Gold) -> DataFrame:
    """Revenue by year, country and category with subtotals and a grand total.

    Categories are few, so the fact is first reduced to one row per (year, customer,
    category); the customer lookup and the rollup then see far fewer rows than it holds.
    """
    reduced = _with_category(gold.fact_sales, gold.dim_products).groupBy(
        F.year("order_date").alias("order_year"), "customer_key", "category").agg(
        F.sum("sales_amount").alias("_sales"), F.count(F.lit(1)).alias("_lines"))
    enriched = _with_country(reduced, gold.dim_customers)
    rolled = enriched.rollup("order_year", "country", "category").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_sales").cast("long").alias("total_sales"),
        F.sum("_lines").cast("long").alias("line_count"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("grouping_level"), "order_year", "country",
                         "category", "total_sales", "line_count")


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each product version's cost beside the previous version's cost.

    Versions of one key are chained without sending a whole key to one task.
    """
    chained = neighbour_in_key(products, [F.col("cat_id"), F.col("prd_key")],
                               [F.col("prd_start_dt"), F.col("prd_id"), F.col("prd_cost")], F.col("prd_cost"),
                               "previous_cost",
                               offset=-1)
    return chained.select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_cost", "previous_cost",
                          (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"))


def sales_kpi_summary(fact: DataFrame) -> DataFrame:
    """Headline revenue, quantity, price and distinct counts of the fact."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.countDistinct("order_number").cast("long").alias("order_count"),
        F.countDistinct("product_key").cast("long").alias("product_count"),
        F.countDistinct("customer_key").cast("long").alias("customer_count"))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Revenue, active customers and quantity per order month."""
    return fact.where(F.col("order_date").isNotNull()).groupBy(
        month_start("order_date").alias("order_month")).agg(
        _sum_long("sales_amount").alias("total_sales"),
        F.countDistinct("customer_key").cast("long").alias("customer_count"),
        _sum_long("quantity").alias("total_quantity"))


def running_total_monthly_sales(fact: DataFrame) -> DataFrame:
    """Monthly revenue with its year-to-date running total and moving average price."""
    monthly = fact.where(F.col("order_date").isNotNull()).groupBy(
        month_start("order_date").alias("order_month")).agg(
        _sum_long("sales_amount").alias("total_sales"), F.avg("price").alias("avg_price"))
    ytd = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("order_month", "total_sales",
                          F.sum("total_sales").over(ytd).cast("long").alias("running_total_sales"),
                          "avg_price", F.avg("avg_price").over(ytd).alias("moving_avg_price"))


def sales_by_country(gold: Gold) -> DataFrame:
    """Revenue, orders and customers per customer country.

    The fact is first reduced to one row per (customer, order) before the
    customer lookup, so the join moves orders rather than order lines.
    """
    reduced = gold.fact_sales.groupBy("customer_key", "order_number").agg(F.sum("sales_amount").alias("_sales"))
    return _with_country(reduced, gold.dim_customers).groupBy("country").agg(
        F.sum("_sales").cast("long").alias("total_sales"),
        F.countDistinct("order_number").cast("long").alias("order_count"),
        F.countDistinct("customer_key").cast("long").alias("customer_count"))


def sales_by_category(gold: Gold) -> DataFrame:
    """Revenue, quantity and distinct products per category and subcategory."""
    return _with_category(gold.fact_sales, gold.dim_products).groupBy("category", "subcategory").agg(
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("product_key").cast("long").alias("product_count"))


def category_share_of_sales(gold: Gold) -> DataFrame:
    """Each category's revenue and percentage share of all revenue."""
    per_category = _with_category(gold.fact_sales, gold.dim_products).groupBy("category").agg(
        _sum_long("sales_amount").alias("total_sales"))
    # One row per category, so the window over all of them stays small.
    grand = F.sum("total_sales").over(Window.partitionBy(F.lit(1)))
    return per_category.select("category", "total_sales",
                               (F.col("total_sales") * 100.0 / grand).alias("share_pct"))


def _ranked_products(gold: Gold, k: int, descending: bool) -> DataFrame:
    totals = gold.fact_sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        _sum_long("sales_amount").alias("total_sales"))
    top = top_k_with_ties(totals, "total_sales", k, descending=descending)
    dim = gold.dim_products.select("product_key", "product_number", "product_name")
    return top.join(dim, "product_key").select(
        "product_key", "product_number", "product_name", "total_sales", "rank")


def top_products_by_revenue(gold: Gold, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue, ties included."""
    return _ranked_products(gold, k, True)


def bottom_products_by_revenue(gold: Gold, k: int = 5) -> DataFrame:
    """The ``k`` lowest-selling sold products by revenue, ties included."""
    return _ranked_products(gold, k, False)


def top_customers_by_revenue(gold: Gold, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue, ties included, with order counts."""
    totals = gold.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        _sum_long("sales_amount").alias("total_sales"),
        F.countDistinct("order_number").cast("long").alias("order_count"))
    top = top_k_with_ties(totals, "total_sales", k)
    dim = gold.dim_customers.select("customer_key", "customer_id", "first_name", "last_name")
    return top.join(dim, "customer_key").select(
        "customer_key", "customer_id", "first_name", "last_name", "total_sales", "order_count", "rank")


def yearly_product_performance(gold: Gold) -> DataFrame:
    """Each product's yearly revenue against its own average year and previous year."""
    dim = gold.dim_products.where(F.col("product_name").isNotNull()).select("product_key", "product_name")
    sales = gold.fact_sales.where(F.col("order_date").isNotNull()).join(dim, "product_key", "inner")
    yearly = sales.groupBy("product_name", F.year("order_date").alias("order_year")).agg(
        _sum_long("sales_amount").alias("current_sales"))
    per_product = Window.partitionBy("product_name")
    by_year = per_product.orderBy("order_year")
    avg = F.avg("current_sales").over(per_product)
    py = F.lag("current_sales").over(by_year)
    out = yearly.select("product_name", "order_year", "current_sales",
                        avg.alias("avg_sales"), py.alias("py_sales"))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")

    def sign_label(d: Column, pos: str, neg: str, zero: str) -> Column:
        return F.when(d > 0, F.lit(pos)).when(d < 0, F.lit(neg)).when(d == 0, F.lit(zero))

    return out.select(
        "product_name", "order_year", "current_sales", "avg_sales", diff_avg.alias("diff_avg"),
        sign_label(diff_avg, "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        "py_sales", diff_py.cast("long").alias("diff_py"),
        sign_label(diff_py, "Increase", "Decrease", "No Change").alias("py_change"))


# ---------------------------------------------------------------- jobs over a source folder


def _gold_job(report, doc: str, name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(gold_from_source(spark, source_dir))
    job.__doc__ = doc
    job.__name__ = name
    return job


def _dated_gold_job(report, doc: str, name: str):
    """A job whose result depends on the run time, which callers may set."""
    def job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
        return report(gold_from_source(spark, source_dir, as_of), as_of)
    job.__doc__ = doc
    job.__name__ = name
    return job


product_cost_segments_job = _gold_job(lambda g: product_cost_segments(g.dim_products),
                                      "Current products per cost band.", "product_cost_segments_job")
customer_spending_segments_job = _gold_job(lambda g: customer_spending_segments(g.fact_sales),
                                           "Customers per VIP / Regular / New segment by history length and spend.",
                                           "customer_spending_segments_job")
customer_report_job = _dated_gold_job(
    customer_report, "One row per purchasing customer: demographics, segment, recency, totals and averages.",
    "customer_report_job")
product_report_job = _dated_gold_job(
    product_report, "One row per sold product: attributes, revenue segment, recency, totals and averages.",
    "product_report_job")
customer_age_bands_job = _dated_gold_job(lambda g, as_of: customer_age_bands(g.dim_customers, as_of),
                                         "Customer dimension rows per age band on the run date.", "customer_age_bands_job")
late_shipments_job = _gold_job(lambda g: late_shipments(g.fact_sales),
                               "Sales shipped after their due date.", "late_shipments_job")
new_customers_by_month_job = _gold_job(lambda g: new_customers_by_month(g.fact_sales),
                                       "New customers per month.", "new_customers_by_month_job")
cohort_retention_job = _gold_job(lambda g: cohort_retention(g.fact_sales),
                                 "Monthly cohort retention.", "cohort_retention_job")
orders_per_customer_distribution_job = _gold_job(
    lambda g: orders_per_customer_distribution(g.fact_sales),
    "Histogram of orders per customer.", "orders_per_customer_distribution_job")
order_summary_job = _gold_job(lambda g: order_summary(g.fact_sales),
                              "One row per order.", "order_summary_job")
customer_demographics_pivot_job = _gold_job(lambda g: customer_demographics_pivot(g.dim_customers),
                                            "Customers per country and gender.",
                                            "customer_demographics_pivot_job")
sales_rollup_year_country_category_job = _gold_job(
    sales_rollup_year_country_category, "Revenue rollup by year, country and category.",
    "sales_rollup_year_country_category_job")
sales_kpi_summary_job = _gold_job(lambda g: sales_kpi_summary(g.fact_sales),
                                  "Headline sales KPIs.", "sales_kpi_summary_job")
monthly_sales_trend_job = _gold_job(lambda g: monthly_sales_trend(g.fact_sales),
                                    "Monthly sales trend.", "monthly_sales_trend_job")
running_total_monthly_sales_job = _gold_job(lambda g: running_total_monthly_sales(g.fact_sales),
                                            "Monthly revenue with year-to-date totals.",
                                            "running_total_monthly_sales_job")
sales_by_country_job = _gold_job(sales_by_country, "Revenue per country.", "sales_by_country_job")
sales_by_category_job = _gold_job(sales_by_category, "Revenue per category.", "sales_by_category_job")
category_share_of_sales_job = _gold_job(category_share_of_sales, "Category revenue shares.",
                                        "category_share_of_sales_job")
top_products_by_revenue_job = _gold_job(top_products_by_revenue, "Top five products.",
                                        "top_products_by_revenue_job")
bottom_products_by_revenue_job = _gold_job(bottom_products_by_revenue, "Bottom five products.",
                                           "bottom_products_by_revenue_job")
top_customers_by_revenue_job = _gold_job(top_customers_by_revenue, "Top ten customers.",
                                         "top_customers_by_revenue_job")
yearly_product_performance_job = _gold_job(yearly_product_performance,
                                           "Yearly product performance.", "yearly_product_performance_job")


def order_fulfilment_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fulfilment times per order year from silver sales."""
    return order_fulfilment_times(silver_from_source(spark, source_dir, tables=["crm_sales_details"])["crm_sales_details"])


def product_cost_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost history of product versions from silver products."""
    return product_cost_history(silver_from_source(spark, source_dir, tables=["crm_prd_info"])["crm_prd_info"])
