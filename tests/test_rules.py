"""Cleansing rules on hand-made edge rows, one per branch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.functions import (
    decode_crm_gender, decode_erp_gender, decode_marital_status, decode_product_line,
    normalize_country, parse_int_date, prefer_known, strip_prefix,
)
from ridgeline.plans import checks, gold, silver
from ridgeline.schemas import BRONZE

D = dt.date

SALES_CASES = [
    # (sales, qty, price) -> (sales, price, flagged by the measure check)
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, False)),
    ((-20, 2, 10), (20, 10, False)),
    ((25, 2, 10), (20, 10, False)),
    ((20, 2, None), (20, 10, False)),
    ((25, 2, None), (25, 12, True)),
    ((20, 2, -10), (20, 10, False)),
    ((None, 2, -10), (20, None, True)),
    ((50, 2, -10), (20, 25, True)),
    ((20, 2, 0), (0, 10, True)),
    ((20, 0, None), (20, None, True)),
    ((20, 0, 10), (0, 10, True)),
    ((-7, 2, None), (None, -3, True)),
    ((None, 2, None), (None, None, True)),
    ((20, None, 10), (20, 10, True)),
]


def _sales_rows(spark, cases):
    rows = [(f"SO{i}", "P-1", 1, 20200101, 20200105, 20200110, s, q, p)
            for i, ((s, q, p), _) in enumerate(cases)]
    return spark.createDataFrame(rows, BRONZE["crm_sales_details"])


def test_sales_repairs_read_raw_values(spark):
    out = silver.silver_sales(_sales_rows(spark, SALES_CASES)).collect()
    by_order = {r.sls_ord_num: r for r in out}
    flagged = {r.sls_ord_num for r in checks.sales_measures(silver.silver_sales(_sales_rows(spark, SALES_CASES))).collect()}
    for i, (_, (sales, price, flag)) in enumerate(SALES_CASES):
        r = by_order[f"SO{i}"]
        assert (r.sls_sales, r.sls_price) == (sales, price), SALES_CASES[i]
        assert (f"SO{i}" in flagged) == flag, SALES_CASES[i]


def test_compact_dates(spark):
    values = [20110203, 20120229, 0, 5489, 201102031, None, 20111303, 20110229, -1234567]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [D(2011, 2, 3), D(2012, 2, 29)] + [None] * 7


PRODUCTS = [
    (1, "AA-BB-X-1", dt.datetime(2011, 7, 1)),
    (2, "AA-BB-X-1", dt.datetime(2012, 7, 1, 9)),
    (3, "AA-BB-X-1", dt.datetime(2013, 3, 1)),
    (4, "CC-DD-X-1", dt.datetime(2014, 1, 1)),
    (5, "AA-BB-Y-2", dt.datetime(2012, 1, 1)),
    (6, "AA-BB-Y-2", dt.datetime(2012, 1, 1)),
    (7, "AA-BB-Z-3", None),
    (8, "AA-BB-Z-3", dt.datetime(2012, 3, 1)),
    (9, "AB-C", dt.datetime(2012, 1, 1)),
]


def test_product_history(spark):
    raw = spark.createDataFrame([(i, k, "n", 10, "M", s, None) for i, k, s in PRODUCTS], BRONZE["crm_prd_info"])
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_end_dt) for r in silver.silver_products(raw).collect()}
    assert got[1] == ("AA_BB", "X-1", D(2012, 6, 30))
    assert got[2] == ("AA_BB", "X-1", D(2013, 2, 28))
    assert got[3] == ("AA_BB", "X-1", None)
    assert got[4] == ("CC_DD", "X-1", None)
    assert sorted([got[5][2], got[6][2]], key=lambda d: (d is not None, d)) == [None, D(2011, 12, 31)]
    assert got[7] == ("AA_BB", "Z-3", D(2012, 2, 29))
    assert got[8][2] is None
    assert got[9] == ("AB_C", "", None)
    flagged = checks.product_date_order(silver.silver_products(raw)).collect()
    assert [(r.prd_key, r.prd_end_dt) for r in flagged] == [("Y-2", D(2011, 12, 31))]


@pytest.mark.parametrize("rule,cases", [
    (decode_marital_status, {"M": "Married", "m": "Married", "M ": "Married", "S": "Single",
                             " M": "N/A", "X": "N/A", None: "N/A"}),
    (decode_crm_gender, {" m ": "Male", "F": "Female", "Male": "N/A", None: "N/A"}),
    (decode_product_line, {"M ": "Mountain", "r": "Road", "S": "Other Sales", "T": "Touring", "Z": "n/a", None: "n/a"}),
    (decode_erp_gender, {"M": "Male", "male": "Male", "f": "Female", " Female ": "Female", " ": "N/A", None: "N/A"}),
    (normalize_country, {"de": "Germany", "US": "United States", " usa": "United States", " ": "N/A",
                         None: "N/A", " france ": "france", "Deutschland": "Deutschland"}),
    (lambda c: strip_prefix(c, "NAS"), {"NASAW1": "AW1", "nasAW1": "AW1", "AW1": "AW1", "NASNAS1": "NAS1",
                                        "NAS": "", None: None}),
])
def test_code_rules(spark, rule, cases):
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.out for r in df.select("v", rule(F.col("v")).alias("out")).collect()}
    assert got == cases


def test_customer_rules(spark):
    rows = [(1, "K1", " Ann ", "Lee", "M", "m", D(2020, 1, 1)),
            (1, "K1", "Old", "Lee", "S", "F", D(2020, 2, 1)),
            (1, "K1", "Older", "Lee", "S", "F", None),
            (2, "K2", "  ", "\tTab", None, None, None),
            (None, "K3", "X", "Y", "M", "M", D(2021, 1, 1))]
    out = {r.cst_id: r for r in silver.silver_customers(spark.createDataFrame(rows, BRONZE["crm_cust_info"])).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_firstname == "Old" and out[1].cst_create_date == D(2020, 2, 1)
    assert out[2].cst_firstname == "" and out[2].cst_lastname == "\tTab"
    assert out[2].cst_marital_status == "N/A" and out[2].cst_gndr == "N/A"


def test_demographics_cutoff(spark):
    rows = [("A", D(2025, 1, 2), "M"), ("B", D(2025, 1, 1), "M"), ("C", D(1890, 1, 1), "M")]
    df = spark.createDataFrame(rows, BRONZE["erp_cust_az12"])
    out = {r.cid: r.bdate for r in silver.silver_demographics(df, dt.datetime(2025, 1, 1, 12)).collect()}
    assert out == {"A": None, "B": D(2025, 1, 1), "C": D(1890, 1, 1)}


def test_gender_fallback(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_known("a", "b")).collect()] == ["Male", "Female", "N/A", "N/A"]


def test_gold_fanout_and_misses(spark):
    cust = spark.createDataFrame([(1, "AW1", "A", "B", "M", "M", D(2020, 1, 1)),
                                  (2, "AW2", "C", "D", "S", "F", D(2020, 1, 1))], BRONZE["crm_cust_info"])
    demo = spark.createDataFrame([("NASAW1", D(1980, 1, 1), "M"), ("aw1 ", D(1981, 1, 1), "F")], BRONZE["erp_cust_az12"])
    loc = spark.createDataFrame([], BRONZE["erp_loc_a101"])
    s = {"crm_cust_info": silver.silver_customers(cust), "erp_cust_az12": silver.silver_demographics(demo),
         "erp_loc_a101": silver.silver_locations(loc)}
    dim = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).collect()
    assert sorted((r.customer_id, r.birthdate) for r in dim) == [(1, D(1980, 1, 1)), (1, D(1981, 1, 1)), (2, None)]
    assert sorted(r.customer_key for r in dim) == [1, 2, 3]
    assert all(r.country is None for r in dim)
    sales = spark.createDataFrame([("SO1", "P-MISSING", 2, 20200101, 20200105, 20200110, 10, 1, 10)],
                                  BRONZE["crm_sales_details"])
    prods = spark.createDataFrame([(1, "AA-BB-P-1", "n", 1, "M", dt.datetime(2020, 1, 1), None)], BRONZE["crm_prd_info"])
    cats = spark.createDataFrame([("AA_BB", "c", "s", "Yes")], BRONZE["erp_px_cat_g1v2"])
    g = gold.build_gold({**s, "crm_sales_details": silver.silver_sales(sales),
                         "crm_prd_info": silver.silver_products(prods), "erp_px_cat_g1v2": silver.silver_categories(cats)})
    fact = g.fact_sales.collect()
    assert len(fact) == 1 and fact[0].product_key is None and fact[0].customer_key == 3
    assert [r.missing for r in checks.fact_orphan_keys(g).collect()] == ["product"]


def test_strict_compact_dates_fail_on_impossible_dates(spark):
    df = spark.createDataFrame([(20111303,)], "d int")
    with pytest.raises(Exception):
        df.select(parse_int_date("d", strict=True)).collect()
    assert df.select(parse_int_date("d")).first()[0] is None


def test_profile_flags_values_outside_the_domain(spark):
    from ridgeline.operators.quality import value_mapping
    df = spark.createDataFrame([("M",), ("X",), (None,)], "v string")
    out = {r.raw_value: r.in_domain for r in value_mapping(df, "t", "v", decode_marital_status,
                                                           allowed=["Married", "Single"]).collect()}
    assert out == {"M": True, "X": False, None: False}


def test_conform_orders_and_casts(spark):
    from ridgeline.sources.tables import conform
    df = spark.createDataFrame([("x", 5)], "cid string, extra int")
    out = conform(df, BRONZE["erp_cust_az12"])
    assert out.columns == ["cid", "bdate", "gen"] and out.first() == ("x", None, None)
