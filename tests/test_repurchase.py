"""Repurchase chances rank customers sensibly and never rest on later purchases."""

import datetime as dt
import math
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ridgeline.plans.repurchase import FEATURES, customer_standings, repurchase_prediction

SCHEMA = "sls_cust_id long, sls_ord_num string, sls_order_dt date, sls_sales int"


def _history(spark):
    """Made-up customers, each with an own pace of orders over three years."""
    rng, rows, end = random.Random(4), [], dt.date(2025, 12, 31)
    for customer in range(400):
        pace, day = rng.choice([40, 90, 300, 800]), dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(600))
        while day <= end:
            rows.append((customer, f"S{customer}-{day}", day, rng.randrange(5, 500)))
            day += dt.timedelta(1 + int(rng.expovariate(1 / pace)))
    return spark.createDataFrame([*rows, (0, "last", end, 5), (None, "x", end, 1), (3, "undated", None, 1)], SCHEMA)


def test_chances_rank_buyers_and_ignore_the_future(spark):
    sales = _history(spark)
    found = repurchase_prediction(sales).collect()
    now, past = dt.date(2025, 12, 31), dt.date(2025, 7, 4)
    assert {r.score_date for r in found} == {now, past}
    assert all(r.bought_again is None for r in found if r.score_date == now)
    checked = {r.sls_cust_id: r for r in found if r.score_date == past}
    buyers = [r.probability for r in checked.values() if r.bought_again]
    others = [r.probability for r in checked.values() if not r.bought_again]
    right = sum((a > b) + (a == b) / 2 for a in buyers for b in others) / (len(buyers) * len(others))
    assert right > 0.75
    # Other later purchases, with the same last date, change outcomes but no probability of the past date.
    other = sales.where((F.col("sls_order_dt") <= F.lit(past)) | (F.col("sls_ord_num") == "last"))
    again = {r.sls_cust_id: r.probability for r in repurchase_prediction(other).collect() if r.score_date == past}
    assert set(again) == set(checked) and all(abs(again[c] - r.probability) < 1e-9 for c, r in checked.items())


def test_short_histories(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repurchase_prediction(empty).collect() == []
    single = spark.createDataFrame([(1, "a", dt.date(2025, 1, 1), 5), (2, "b", dt.date(2025, 1, 1), None)], SCHEMA)
    assert [(r.score_date, r.bought_again, 0 <= r.probability <= 1) for r in repurchase_prediction(single).collect()] == [
        (dt.date(2025, 1, 1), None, True)] * 2


def test_chances_after_an_observed_query(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert all(0 < r.probability < 1 for r in repurchase_prediction(_history(spark)).collect())


def test_standings_count_orders_with_lines_on_several_days(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 8, 1)]
    sales = spark.createDataFrame([(1, "a", days[0], 10), (1, "a", days[2], 5), (1, "b", days[1], None), (1, None, days[1], 7),
                                   (2, "c", days[2], 1)], SCHEMA)
    found = customer_standings(sales, [days[1], days[2]], 20)
    rows = {(r.score_date, r.sls_cust_id): tuple(round(math.expm1(r[c])) for c in FEATURES) + (r.bought_again,) for r in found.collect()}
    assert rows == {(days[1], 1): (2, 1, 0, 59, 17, False), (days[2], 1): (2, 1, 0, 212, 22, False), (days[2], 2): (1, 1, 0, 0, 1, False)}
    # Neither the dates nor the distinct counts repeat the lines before they are shuffled.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
