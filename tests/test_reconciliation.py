"""Change report, fan-out and reconciliation on small made-up tables with known answers."""

import datetime as dt

from ridgeline.plans import reconciliation
from ridgeline.plans.gold import Gold, fact_sales
from ridgeline.plans.golden_records import customer_golden_records
from ridgeline.plans.silver import silver_sales
from ridgeline.schemas import BRONZE


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_changed_keys_and_their_mirror(spark):
    schema = "cid string, cntry string"
    old = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "x"), ("C", "x"), ("C", None), (None, "x"), ("E ", "x")], schema)
    new = spark.createDataFrame([("A", "x"), ("B", "X"), ("D", "x"), ("D", "y"), ("C", None), (None, "x"), ("E", "x")], schema)
    found = _rows(reconciliation.changed_keys(old, new, "t", "cid"))
    assert found == [("t", "B", "changed", 1, 1), ("t", "C", "changed", 1, 0), ("t", "D", "new", 0, 2),
                     ("t", "E", "new", 0, 1), ("t", "E ", "missing", 1, 0)]
    mirror = {"new": "missing", "missing": "new", "changed": "changed"}
    assert _rows(reconciliation.changed_keys(new, old, "t", "cid")) == sorted(
        (t, k, mirror[c], added, removed) for t, k, c, removed, added in found)


def _sales_and_gold(spark):
    """Raw sales lines, and dimensions in which product P2 and customer 7 are held twice."""
    raw = spark.createDataFrame([
        ("S1", "P1", 5, 20240110, None, None, 10, 1, 10), ("S2", "p2 ", 7, 20240111, None, None, 20, 2, 10),
        ("S3", "P2", 9, 20240201, None, None, None, 3, 5), ("S4", None, None, 0, None, None, 8, 1, 8),
        ("S4", None, None, 0, None, None, 8, 1, 8)], BRONZE["crm_sales_details"])
    products = spark.createDataFrame([(1, "P1"), (2, "P2"), (3, "P2")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 5), (2, 7), (3, 7)], "customer_key long, customer_id long")
    return raw, Gold(customers, products, fact_sales(silver_sales(raw), products, customers))


def test_fanout_of_repeated_dimension_keys(spark):
    raw, gold = _sales_and_gold(spark)
    found = _rows(reconciliation.order_line_fanout_audit(silver_sales(raw), gold))
    assert found == [("S2", "p2 ", 7, 20, 2, 2, 4, 60), ("S3", "P2", 9, 15, 2, 0, 2, 15)]
    assert sum(r[6] - 1 for r in found) == gold.fact_sales.count() - raw.count()


def test_revenue_adds_up_from_raw_lines_to_gold(spark):
    raw, gold = _sales_and_gold(spark)
    found = {r.order_month: r.asDict() for r in reconciliation.sales_reconciliation(raw, gold).collect()}
    assert set(found) == {dt.date(2024, 1, 1), dt.date(2024, 2, 1), None}
    assert all(r["source_sales"] + r["repair_change"] + r["fanout_change"] == r["gold_sales"] for r in found.values())
    january, february, undated = found[dt.date(2024, 1, 1)], found[dt.date(2024, 2, 1)], found[None]
    assert (january["source_lines"], january["source_sales"], january["fanout_change"], january["gold_rows"]) == (2, 30, 60, 5)
    assert (february["source_sales"], february["repair_change"], february["unlinked_sales"]) == (0, 15, 30)
    assert (undated["source_lines"], undated["gold_sales"], undated["unlinked_sales"]) == (2, 16, 16)


def test_golden_records_keep_the_best_known_values(spark):
    d = dt.date
    customers = spark.createDataFrame([
        (1, "CK1", "Ann", "Lee", "Married", "N/A", d(2020, 1, 1)), (2, "ck1 ", "", "Li", "N/A", "Female", d(2021, 1, 1)),
        (3, "CK1", "Anna", None, "Single", "N/A", None), (4, "CK4", None, "Fox", "N/A", "N/A", None),
        (5, "CK5", "Tie", "One", "Single", "Male", d(2020, 1, 1)), (6, "CK5", "Tie", "Two", "Married", "Male", d(2020, 1, 1))],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, "
        "cst_create_date date")
    demographics = spark.createDataFrame([("CK1", d(1980, 1, 1)), ("ck1", None), ("CK4", d(1970, 1, 1)), ("CK4", d(1971, 1, 1))],
                                         "cid string, bdate date")
    locations = spark.createDataFrame([("CK1", "France"), ("CK1", "N/A"), ("CK5", "")], "cid string, cntry string")
    sales = spark.createDataFrame([("A", 1, 10), ("A", 2, 5), ("B", 3, None), (None, 3, 1), ("C", 6, 7), ("Z", 99, 50)],
                                  "sls_ord_num string, sls_cust_id long, sls_sales int")
    found = _rows(customer_golden_records(customers, demographics, locations, sales))
    assert found == [(1, 3, "Ann", "Li", "Married", "Female", d(1980, 1, 1), "France", 2, 16),
                     (4, 1, None, "Fox", "N/A", "N/A", None, None, 0, 0),
                     (5, 2, "Tie", "Two", "Married", "Male", None, None, 1, 7)]
