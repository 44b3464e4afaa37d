"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each constant is a complete query over the raw tables registered as views under
their own names (``crm_cust_info``, ``crm_sales_details``, ...), with the run
time fixed at the library's default as-of time.  Where a query leaves an
order open, the SQL breaks ties the same way as the Spark job, so results can
be compared row for row.
"""

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
AS_OF_DATE = "DATE '2026-01-01'"


def _key(col: str) -> str:
    """Comparison form of a text key: trailing spaces removed, upper-cased."""
    return f"upper(rtrim({col}, ' '))"


def _int_date(col: str) -> str:
    return (f"CASE WHEN {col} = 0 OR length(CAST({col} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CUSTOMERS = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
  cst_create_date, {AS_OF} AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
        cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS = f"""
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
  CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
    WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY {_key('prd_key')} ORDER BY prd_start_dt ASC NULLS FIRST,
    prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
    prd_end_dt ASC NULLS FIRST) AS DATE) - INTERVAL 1 DAY AS DATE)
    AS prd_end_dt,
  {AS_OF} AS dwh_create_date
FROM crm_prd_info
"""

_NEW_SALES = """CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
            OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
       THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER)"""
_NEW_PRICE = """CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
       ELSE sls_price END AS INTEGER)"""

SILVER_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  {_int_date('sls_order_dt')} AS sls_order_dt, {_int_date('sls_ship_dt')} AS sls_ship_dt,
  {_int_date('sls_due_dt')} AS sls_due_dt,
  {_NEW_SALES} AS sls_sales,
  sls_quantity,
  {_NEW_PRICE} AS sls_price,
  {AS_OF} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
  CASE WHEN bdate > {AS_OF_DATE} THEN NULL ELSE bdate END AS bdate,
  CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
       WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'N/A' END AS gen,
  {AS_OF} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS = f"""
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
       ELSE trim(cntry, ' ') END AS cntry,
  {AS_OF} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES = f"SELECT id, cat, subcat, maintenance, {AS_OF} AS dwh_create_date FROM erp_px_cat_g1v2"

_SILVER = f"""
WITH s_cust AS ({SILVER_CUSTOMERS}), s_prd AS ({SILVER_PRODUCTS}), s_sales AS ({SILVER_SALES}),
     s_demo AS ({SILVER_DEMOGRAPHICS}), s_loc AS ({SILVER_LOCATIONS}), s_cat AS ({SILVER_CATEGORIES}),
"""

_DIMS = _SILVER + f"""
cust_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender, d.bdate AS birthdate, c.cst_create_date
  FROM s_cust c
  LEFT JOIN s_demo d ON {_key('d.cid')} = {_key('c.cst_key')}
  LEFT JOIN s_loc l ON {_key('l.cid')} = {_key('c.cst_key')}),
dim_c AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
    first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
    gender NULLS FIRST, birthdate NULLS FIRST, cst_create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM cust_rows),
prod_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM s_prd p LEFT JOIN s_cat g ON {_key('g.id')} = {_key('p.cat_id')}
  WHERE p.prd_end_dt IS NULL),
dim_p AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
    product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
    subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT)
    AS product_key, *
  FROM prod_rows),
fact AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN dim_p p ON {_key('p.product_number')} = {_key('s.sls_prd_key')}
  LEFT JOIN dim_c c ON c.customer_id = s.sls_cust_id)
"""

DIM_CUSTOMERS = _DIMS + "SELECT * FROM dim_c"
DIM_PRODUCTS = _DIMS + "SELECT * FROM dim_p"
FACT_SALES = _DIMS + "SELECT * FROM fact"

FACT_SALES_POINT_IN_TIME = _SILVER + f"""
pit AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, p.prd_id, p.cat_id, p.prd_cost
  FROM s_sales s LEFT JOIN s_prd p
    ON {_key('p.prd_key')} = {_key('s.sls_prd_key')} AND p.prd_start_dt <= s.sls_order_dt
   AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt))
SELECT * FROM pit
"""

CHECK_CUSTOMER_ID_DUPLICATES = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_ID_DUPLICATES = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_UNTRIMMED_TEXT = """
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2)
SELECT table_name, column_name, value, count(*) AS row_count FROM v
WHERE value <> trim(value, ' ') GROUP BY ALL
"""

CHECK_PRODUCT_COST = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

CHECK_PRODUCT_DATE_ORDER = _SILVER + """
x AS (SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM s_prd WHERE prd_end_dt < prd_start_dt)
SELECT * FROM x
"""

CHECK_SALES_DATE_ORDER = _SILVER + """
x AS (SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM s_sales
      WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
SELECT * FROM x
"""

CHECK_SALES_MEASURES = _SILVER + """
x AS (SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM s_sales
      WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
         OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
         OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
         OR coalesce(sls_quantity <> sls_sales // nullif(sls_price, 0), false)
         OR coalesce(sls_price <> sls_sales // nullif(sls_quantity, 0), false))
SELECT * FROM x
"""

CHECK_FUTURE_BIRTHDATES = f"SELECT cid, bdate FROM erp_cust_az12 WHERE bdate > {AS_OF_DATE}"

_ERP_CLEAN = "CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END"

ERP_IDS_MATCHING_CRM = _SILVER + f"""
x AS (SELECT {_ERP_CLEAN} AS cid FROM s_demo)
SELECT cid FROM x WHERE {_key('cid')} IN (SELECT {_key('cst_key')} FROM s_cust WHERE cst_key IS NOT NULL)
"""

ERP_IDS_MISSING_FROM_CRM = _SILVER + f"""
keys AS (SELECT DISTINCT {_key('cst_key')} AS k FROM s_cust WHERE cst_key IS NOT NULL),
ids AS (SELECT 'erp_cust_az12' AS table_name, cid AS silver_cid, {_ERP_CLEAN} AS clean_id FROM s_demo
        UNION ALL SELECT 'erp_loc_a101', cid, cid FROM s_loc)
SELECT * FROM ids WHERE clean_id IS NULL OR {_key('clean_id')} NOT IN (SELECT k FROM keys)
"""

PRODUCTS_MISSING_CATEGORY = _SILVER + f"""
x AS (SELECT prd_id, cat_id, prd_key FROM s_prd
      WHERE cat_id IS NULL OR {_key('cat_id')} NOT IN (SELECT {_key('id')} FROM s_cat WHERE id IS NOT NULL))
SELECT * FROM x
"""

COUNTRY_MAPPING_AUDIT = """
SELECT cntry AS cntry_old,
  CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A' ELSE trim(cntry, ' ') END AS cntry_new,
  count(*) AS row_count
FROM erp_loc_a101 GROUP BY cntry ORDER BY cntry_new
"""

SALES_REPAIR_AUDIT = f"""
WITH x AS (SELECT sls_ord_num, sls_prd_key, sls_sales AS raw_sales, sls_quantity AS raw_quantity,
             sls_price AS raw_price, {_NEW_SALES} AS new_sales, {_NEW_PRICE} AS new_price
           FROM crm_sales_details)
SELECT *, CASE WHEN raw_sales IS DISTINCT FROM new_sales AND raw_price IS DISTINCT FROM new_price THEN 'both'
               WHEN raw_sales IS DISTINCT FROM new_sales THEN 'sales' ELSE 'price' END AS repair
FROM x WHERE raw_sales IS DISTINCT FROM new_sales OR raw_price IS DISTINCT FROM new_price
"""

CRM_ERP_GENDER_CONFLICTS = _SILVER + f"""
x AS (SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
      FROM s_cust c JOIN s_demo d ON {_key('d.cid')} = {_key('c.cst_key')}
      WHERE c.cst_gndr <> 'N/A' AND d.gen <> 'N/A' AND c.cst_gndr <> d.gen)
SELECT * FROM x
"""

BUSINESS_KEY_FANOUT = _SILVER + f"""
k AS (SELECT 'erp_cust_az12' AS lookup, {_key('cid')} AS business_key FROM s_demo
      UNION ALL SELECT 'erp_loc_a101', {_key('cid')} FROM s_loc
      UNION ALL SELECT 'erp_px_cat_g1v2', {_key('id')} FROM s_cat
      UNION ALL SELECT 'crm_cust_info', {_key('cst_key')} FROM s_cust
      UNION ALL SELECT 'crm_prd_info', {_key('prd_key')} FROM s_prd WHERE prd_end_dt IS NULL)
SELECT lookup, business_key, count(*) AS row_count FROM k WHERE business_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

PROFILE_CODE_DOMAINS = """
WITH v AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
    CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
      AS clean_value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen,
    CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
         WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'N/A' END FROM erp_cust_az12
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, maintenance FROM erp_px_cat_g1v2)
SELECT table_name, column_name, raw_value, clean_value, count(*) AS row_count FROM v GROUP BY ALL
"""

GOLD_NOT_EMPTY = _DIMS + """
SELECT 'dim_customers' AS object_name, (SELECT count(*) > 0 FROM dim_c) AS has_rows
UNION ALL SELECT 'dim_products', (SELECT count(*) > 0 FROM dim_p)
UNION ALL SELECT 'fact_sales', (SELECT count(*) > 0 FROM fact)
"""

NULL_SURROGATE_KEYS = _DIMS + """
, n AS (
  SELECT 'dim_customers' AS object_name, 'customer_key' AS column_name, count(*) FILTER (customer_key IS NULL) AS null_count FROM dim_c
  UNION ALL SELECT 'dim_products', 'product_key', count(*) FILTER (product_key IS NULL) FROM dim_p
  UNION ALL SELECT 'fact_sales', 'product_key', count(*) FILTER (product_key IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'customer_key', count(*) FILTER (customer_key IS NULL) FROM fact)
SELECT object_name, column_name, null_count, null_count = 0 AS passed FROM n
"""

FACT_ORPHAN_KEYS = _DIMS + """
SELECT f.order_number, f.order_date, f.sales_amount,
  CASE WHEN p.product_key IS NULL AND c.customer_key IS NULL THEN 'both'
       WHEN p.product_key IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM fact f LEFT JOIN dim_p p ON p.product_key = f.product_key LEFT JOIN dim_c c ON c.customer_key = f.customer_key
WHERE p.product_key IS NULL OR c.customer_key IS NULL
"""

_AGE = f"""(date_part('year', {AS_OF_DATE}) - date_part('year', birthdate)
  - CASE WHEN (date_part('month', {AS_OF_DATE}), date_part('day', {AS_OF_DATE}))
              < (date_part('month', birthdate), date_part('day', birthdate)) THEN 1 ELSE 0 END)"""


def _age_group(age: str) -> str:
    return (f"CASE WHEN {age} IS NULL THEN 'Unknown' WHEN {age} < 20 THEN 'Under 20' WHEN {age} < 30 THEN '20-29' "
            f"WHEN {age} < 40 THEN '30-39' WHEN {age} < 50 THEN '40-49' ELSE '50 and above' END")


def _months(a: str, b: str) -> str:
    return f"((date_part('year', {b}) - date_part('year', {a})) * 12 + date_part('month', {b}) - date_part('month', {a}))"


PRODUCT_COST_SEGMENTS = _DIMS + """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500' WHEN cost <= 1000 THEN '500-1000'
            ELSE 'Above 1000' END AS cost_range, count(*) AS product_count
FROM dim_p GROUP BY 1
"""

CUSTOMER_SPENDING_SEGMENTS = _DIMS + f"""
, per AS (SELECT customer_key, coalesce(sum(sales_amount), 0) AS spending,
             {_months('min(order_date)', 'max(order_date)')} AS lifespan
          FROM fact WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key)
SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END
  AS customer_segment, count(*) AS customer_count
FROM per GROUP BY 1
"""

CUSTOMER_AGE_BANDS = _DIMS + f"""
SELECT {_age_group(_AGE)} AS age_group, count(*) AS customer_count FROM dim_c GROUP BY 1
"""

ORDER_FULFILMENT_TIMES = _SILVER + """
x AS (SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS line_count,
        avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship, avg(sls_due_dt - sls_order_dt) AS avg_days_to_due,
        avg(CASE WHEN sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL
                 THEN CASE WHEN sls_ship_dt > sls_due_dt THEN 1.0 ELSE 0.0 END END) AS late_share
      FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1)
SELECT * FROM x
"""

LATE_SHIPMENTS = _DIMS + """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
  CAST(shipping_date - due_date AS INTEGER) AS days_late
FROM fact WHERE shipping_date > due_date
"""

NEW_CUSTOMERS_BY_MONTH = _DIMS + """
, first AS (SELECT customer_key, date_trunc('month', min(order_date)) AS m FROM fact
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT CAST(m AS DATE) AS first_order_month, count(*) AS new_customers FROM first GROUP BY 1
"""

COHORT_RETENTION = _DIMS + f"""
, act AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m FROM fact
          WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
coh AS (SELECT customer_key, min(m) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
x AS (SELECT coh.cohort_month, CAST({_months('coh.cohort_month', 'act.m')} AS INTEGER) AS months_since,
        count(*) AS active_customers
      FROM act JOIN coh USING (customer_key) GROUP BY 1, 2)
SELECT x.cohort_month, x.months_since, s.cohort_size, x.active_customers,
  x.active_customers / s.cohort_size AS retention_rate
FROM x JOIN sizes s USING (cohort_month)
"""

ORDERS_PER_CUSTOMER_DISTRIBUTION = _DIMS + """
, per AS (SELECT customer_key, count(DISTINCT order_number) AS n FROM fact WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT n AS orders_per_customer, count(*) AS customer_count FROM per GROUP BY 1
"""

ORDER_SUMMARY = _DIMS + """
SELECT order_number, min(order_date) AS order_date, count(*) AS line_count,
  CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT product_key) AS product_count
FROM fact WHERE order_number IS NOT NULL GROUP BY 1
"""

CUSTOMER_DEMOGRAPHICS_PIVOT = _DIMS + """
SELECT country, count(*) FILTER (gender = 'Male') AS male, count(*) FILTER (gender = 'Female') AS female,
  count(*) FILTER (gender IS NULL OR gender NOT IN ('Male', 'Female')) AS other, count(*) AS total
FROM dim_c GROUP BY country
"""

SALES_ROLLUP_YEAR_COUNTRY_CATEGORY = _DIMS + """
, e AS (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, p.category, f.sales_amount
        FROM fact f LEFT JOIN dim_c c ON c.customer_key = f.customer_key
        LEFT JOIN dim_p p ON p.product_key = f.product_key),
r AS (SELECT grouping(order_year, country, category) AS g, order_year, country, category,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS line_count
      FROM e GROUP BY ROLLUP (order_year, country, category))
SELECT CAST(CASE g WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
  order_year, country, category, total_sales, line_count FROM r
"""

PRODUCT_COST_HISTORY = _SILVER + """
x AS (SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_cost,
        lag(prd_cost) OVER w AS previous_cost, prd_cost - lag(prd_cost) OVER w AS cost_change
      FROM s_prd WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                                    prd_cost NULLS FIRST))
SELECT * FROM x
"""

SALES_KPI_SUMMARY = _DIMS + """
SELECT count(*) AS fact_rows, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(price) AS avg_price,
  count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
  count(DISTINCT customer_key) AS customer_count
FROM fact
"""

MONTHLY_SALES_TREND = _DIMS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
  count(DISTINCT customer_key) AS customer_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact WHERE order_date IS NOT NULL GROUP BY 1
"""

RUNNING_TOTAL_MONTHLY_SALES = _DIMS + """
, m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
          CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price
        FROM fact WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month, total_sales, CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales, avg_price,
  avg(avg_price) OVER w AS moving_avg_price
FROM m WINDOW w AS (PARTITION BY year(order_month) ORDER BY order_month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SALES_BY_COUNTRY = _DIMS + """
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.order_number) AS order_count,
  count(DISTINCT f.customer_key) AS customer_count
FROM fact f LEFT JOIN dim_c c ON c.customer_key = f.customer_key GROUP BY 1
"""

SALES_BY_CATEGORY = _DIMS + """
SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.product_key) AS product_count
FROM fact f LEFT JOIN dim_p p ON p.product_key = f.product_key GROUP BY 1, 2
"""

CATEGORY_SHARE_OF_SALES = _DIMS + """
, c AS (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM fact f LEFT JOIN dim_p p ON p.product_key = f.product_key GROUP BY 1)
SELECT category, total_sales, total_sales * 100.0 / sum(total_sales) OVER () AS share_pct FROM c
"""


def _ranked_products(direction: str) -> str:
    return _DIMS + f"""
, t AS (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact
        WHERE product_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_sales {direction}) AS INTEGER) AS rank FROM t)
SELECT r.product_key, p.product_number, p.product_name, r.total_sales, r.rank
FROM r LEFT JOIN dim_p p USING (product_key) WHERE r.rank <= 5
"""


TOP_PRODUCTS_BY_REVENUE = _ranked_products("DESC")
BOTTOM_PRODUCTS_BY_REVENUE = _ranked_products("ASC")

TOP_CUSTOMERS_BY_REVENUE = _DIMS + """
, t AS (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
          count(DISTINCT order_number) AS order_count
        FROM fact WHERE customer_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank FROM t)
SELECT r.customer_key, c.customer_id, c.first_name, c.last_name, r.total_sales, r.order_count, r.rank
FROM r LEFT JOIN dim_c c USING (customer_key) WHERE r.rank <= 10
"""

YEARLY_PRODUCT_PERFORMANCE = _DIMS + """
, y AS (SELECT p.product_name, CAST(year(f.order_date) AS INTEGER) AS order_year,
          CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
        FROM fact f JOIN dim_p p ON p.product_key = f.product_key
        WHERE f.order_date IS NOT NULL AND p.product_name IS NOT NULL GROUP BY 1, 2),
z AS (SELECT *, avg(current_sales) OVER (PARTITION BY product_name) AS avg_sales,
        lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales FROM y)
SELECT product_name, order_year, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
  CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
       WHEN current_sales - avg_sales = 0 THEN 'Avg' END AS avg_change,
  py_sales, current_sales - py_sales AS diff_py,
  CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease'
       WHEN current_sales - py_sales = 0 THEN 'No Change' END AS py_change
FROM z
"""

CUSTOMER_REPORT = _DIMS + f"""
, h AS (SELECT customer_key, min(order_date) AS first_d, max(order_date) AS last_order_date,
          count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
          CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT product_key) AS total_products
        FROM fact WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
j AS (SELECT h.*, CAST({_months('first_d', 'last_order_date')} AS INTEGER) AS lifespan, c.customer_number,
        c.first_name, c.last_name, c.birthdate FROM h LEFT JOIN dim_c c USING (customer_key)),
a AS (SELECT *, CAST({_AGE} AS INTEGER) AS age FROM j)
SELECT customer_key, customer_number, first_name || ' ' || last_name AS customer_name, age,
  {_age_group('age')} AS age_group,
  CASE WHEN lifespan >= 12 AND coalesce(total_sales, 0) > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular'
       ELSE 'New' END AS customer_segment,
  last_order_date, CAST({_months('last_order_date', AS_OF_DATE)} AS INTEGER) AS recency,
  total_orders, total_sales, total_quantity, total_products, lifespan,
  CASE WHEN total_orders = 0 THEN NULL ELSE total_sales / total_orders END AS avg_order_value,
  CASE WHEN lifespan = 0 THEN CAST(total_sales AS DOUBLE) ELSE total_sales / lifespan END AS avg_monthly_spend
FROM a
"""

PRODUCT_REPORT = _DIMS + f"""
, h AS (SELECT product_key, min(order_date) AS first_d, max(order_date) AS last_sale_date,
          count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
          CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers,
          avg(CASE WHEN quantity > 0 AND sales_amount IS NOT NULL THEN sales_amount / quantity END)
            AS avg_selling_price
        FROM fact WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
j AS (SELECT h.*, CAST({_months('first_d', 'last_sale_date')} AS INTEGER) AS lifespan, p.product_name,
        p.category, p.subcategory, p.cost FROM h LEFT JOIN dim_p p USING (product_key))
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
  CAST({_months('last_sale_date', AS_OF_DATE)} AS INTEGER) AS recency, lifespan,
  CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
       ELSE 'Low-Performer' END AS product_segment,
  total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
  CASE WHEN total_orders = 0 THEN NULL ELSE total_sales / total_orders END AS avg_order_revenue,
  CASE WHEN lifespan = 0 THEN CAST(total_sales AS DOUBLE) ELSE total_sales / lifespan END AS avg_monthly_revenue
FROM j
"""

EXACT_DUPLICATE_ROWS = """
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info)) AS distinct_rows FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info)) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details)) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_az12)) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_loc_a101)) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2)) FROM erp_px_cat_g1v2
UNION ALL SELECT 'landing_lines', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_lines)) FROM landing_lines
"""
EXACT_DUPLICATE_ROWS = f"SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows FROM ({EXACT_DUPLICATE_ROWS})"

STREAMING_DAILY_REVENUE = _SILVER + """
x AS (SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales
      FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1)
SELECT * FROM x
"""

STREAMING_SALES_DEDUP = "SELECT DISTINCT * FROM crm_sales_details"

HEAVY_HITTER_PRODUCTS = """
WITH k AS (SELECT upper(trim(sls_prd_key, ' ')) AS product_number FROM crm_sales_details WHERE sls_prd_key IS NOT NULL),
c AS (SELECT product_number, count(*) AS lines FROM k GROUP BY 1),
n AS (SELECT count(*) AS n FROM k)
SELECT product_number, CAST(lines AS DOUBLE) AS est_lines, lines / n AS est_share FROM c, n WHERE lines >= 0.01 * n
"""

CUSTOMER_HISTORY = """
WITH v AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
n AS (SELECT *, lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST,
        cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
        cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS nxt,
    row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
        cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
        cst_gndr DESC NULLS LAST) AS from_last FROM v)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'N/A' END AS cst_gndr,
  cst_create_date AS valid_from, CAST(nxt - INTERVAL 1 DAY AS DATE) AS valid_to, from_last = 1 AS is_current
FROM n
"""

# Query name -> reference SQL, for every query whose result SQL can state.
BY_QUERY = {
    "silver_customers": SILVER_CUSTOMERS,
    "silver_products": SILVER_PRODUCTS,
    "silver_sales": SILVER_SALES,
    "silver_demographics": SILVER_DEMOGRAPHICS,
    "silver_locations": SILVER_LOCATIONS,
    "silver_categories": SILVER_CATEGORIES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
    "fact_sales_point_in_time": FACT_SALES_POINT_IN_TIME,
    "check_customer_id_duplicates": CHECK_CUSTOMER_ID_DUPLICATES,
    "check_product_id_duplicates": CHECK_PRODUCT_ID_DUPLICATES,
    "check_untrimmed_text": CHECK_UNTRIMMED_TEXT,
    "check_product_cost": CHECK_PRODUCT_COST,
    "check_product_date_order": CHECK_PRODUCT_DATE_ORDER,
    "check_sales_date_order": CHECK_SALES_DATE_ORDER,
    "check_sales_measures": CHECK_SALES_MEASURES,
    "check_future_birthdates": CHECK_FUTURE_BIRTHDATES,
    "erp_ids_matching_crm": ERP_IDS_MATCHING_CRM,
    "erp_ids_missing_from_crm": ERP_IDS_MISSING_FROM_CRM,
    "products_missing_category": PRODUCTS_MISSING_CATEGORY,
    "country_mapping_audit": COUNTRY_MAPPING_AUDIT,
    "profile_code_domains": PROFILE_CODE_DOMAINS,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "sales_repair_audit": SALES_REPAIR_AUDIT,
    "crm_erp_gender_conflicts": CRM_ERP_GENDER_CONFLICTS,
    "business_key_fanout": BUSINESS_KEY_FANOUT,
    "gold_not_empty": GOLD_NOT_EMPTY,
    "null_surrogate_keys": NULL_SURROGATE_KEYS,
    "fact_orphan_keys": FACT_ORPHAN_KEYS,
    "product_cost_segments": PRODUCT_COST_SEGMENTS,
    "customer_spending_segments": CUSTOMER_SPENDING_SEGMENTS,
    "customer_report": CUSTOMER_REPORT,
    "product_report": PRODUCT_REPORT,
    "customer_age_bands": CUSTOMER_AGE_BANDS,
    "order_fulfilment_times": ORDER_FULFILMENT_TIMES,
    "late_shipments": LATE_SHIPMENTS,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH,
    "cohort_retention": COHORT_RETENTION,
    "orders_per_customer_distribution": ORDERS_PER_CUSTOMER_DISTRIBUTION,
    "order_summary": ORDER_SUMMARY,
    "customer_demographics_pivot": CUSTOMER_DEMOGRAPHICS_PIVOT,
    "sales_rollup_year_country_category": SALES_ROLLUP_YEAR_COUNTRY_CATEGORY,
    "product_cost_history": PRODUCT_COST_HISTORY,
    "sales_kpi_summary": SALES_KPI_SUMMARY,
    "monthly_sales_trend": MONTHLY_SALES_TREND,
    "running_total_monthly_sales": RUNNING_TOTAL_MONTHLY_SALES,
    "sales_by_country": SALES_BY_COUNTRY,
    "sales_by_category": SALES_BY_CATEGORY,
    "category_share_of_sales": CATEGORY_SHARE_OF_SALES,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
    "bottom_products_by_revenue": BOTTOM_PRODUCTS_BY_REVENUE,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE,
    "yearly_product_performance": YEARLY_PRODUCT_PERFORMANCE,
    "streaming_daily_revenue": STREAMING_DAILY_REVENUE,
    "streaming_sales_dedup": STREAMING_SALES_DEDUP,
    "customer_history": CUSTOMER_HISTORY,
}
