"""Which customers buy again: a model of the purchase history, scored now and at a past date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.quality import union_all
from ridgeline.plans.silver import silver_from_source
from ridgeline.sources.scratch import fresh_folder

HORIZON_DAYS = 180
FEATURES = ["orders", "recent_orders", "days_since_last", "days_known", "sales"]
RESULT = "score_date date, sls_cust_id bigint, bought_again boolean, probability double"


def _log(amount: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(amount, F.lit(0)), F.lit(0)).cast("double"))


def customer_standings(sales: DataFrame, dates: list, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every customer known at each of ``dates``: features of the rows up to then, and whether a purchase followed.

    Each order is reduced to one row that holds its part in all dates, and these to one row for each customer, so
    the lines are shuffled once however many dates there are.  Amounts and counts are on a logarithmic scale.
    """
    day, by_order, by_customer, standings = F.col("sls_order_dt"), [], [], []
    for i, date in enumerate(map(F.lit, dates)):
        last, amount, again = (F.col(f"{name}_{i}") for name in ("last", "amount", "again"))
        by_order += [F.max(F.when(day <= date, day)).alias(f"last_{i}"),
                     F.sum(F.when(day <= date, F.col("sls_sales"))).alias(f"amount_{i}"),
                     F.bool_or((day > date) & (day <= F.date_add(date, horizon))).alias(f"again_{i}")]
        numbered = F.col("sls_ord_num").isNotNull()
        by_customer += [F.count_if(numbered & last.isNotNull()).alias(f"orders_{i}"),
                        F.count_if(numbered & (last > F.date_sub(date, 2 * horizon))).alias(f"recent_{i}"),
                        F.max(last).alias(f"last_{i}"), F.sum(amount).alias(f"amount_{i}"), F.bool_or(again).alias(f"again_{i}")]
        standings.append(F.struct(
            date.alias("score_date"), _log(F.col(f"orders_{i}")).alias("orders"), _log(F.col(f"recent_{i}")).alias("recent_orders"),
            _log(F.date_diff(date, last)).alias("days_since_last"), _log(F.date_diff(date, F.col("first"))).alias("days_known"),
            _log(amount).alias("sales"), again.alias("bought_again"), last.isNotNull().alias("_known")))
    orders = sales.groupBy("sls_cust_id", "sls_ord_num").agg(F.min(day).alias("first"), *by_order)
    customers = orders.groupBy("sls_cust_id").agg(F.min("first").alias("first"), *by_customer)
    return customers.select("sls_cust_id", F.inline(F.array(*standings))).where("_known").drop("_known")


def _chance(scaler, model) -> Column:
    """The model's probability of a purchase, from the plain features.

    As an expression it holds only numbers.  A fitted model also holds its session, which Spark cannot
    send to executors once a query of that session has been observed.
    """
    score = F.lit(float(model.intercept))
    for name, weight, mean, std in zip(FEATURES, model.coefficients, scaler.mean, scaler.std):
        if std > 0:
            score = score + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def repurchase_prediction(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The probability that each customer buys again within ``horizon`` days, from silver sales.

    Customers are scored at the latest order date and ``horizon`` days before it, where ``bought_again`` shows what
    followed.  A score date's model learns from the standings ``horizon`` days earlier, whose outcome is known by
    then: nothing later than a score date shapes its probabilities.  Where that history holds only one outcome, the
    number of orders alone ranks the customers.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    spark = sales.sparkSession
    known = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    latest = known.agg(F.max("sls_order_dt")).first()[0]
    if latest is None:
        return spark.createDataFrame([], RESULT)
    now, before, earlier = (latest - timedelta(days=horizon * n) for n in range(3))
    path = fresh_folder(spark, "standings")
    customer_standings(known, [now, before, earlier], horizon).write.parquet(path)
    standings = spark.read.parquet(path).withColumn("label", F.col("bought_again").cast("double"))

    scored = []
    for date, learned_at in ((now, before), (before, earlier)):
        rows, lesson = (standings.where(F.col("score_date") == F.lit(d)) for d in (date, learned_at))
        if lesson.select("label").distinct().count() == 2:
            model = Pipeline(stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                LogisticRegression(regParam=0.001, maxIter=50)]).fit(lesson)
            rows = rows.withColumn("chance", _chance(*model.stages[1:]))
        else:
            rows = rows.withColumn("chance", F.lit(1.0) - F.exp(-F.col("orders")))
        outcome = F.lit(None).cast("boolean") if date == now else F.col("bought_again")
        scored.append(rows.select("score_date", "sls_cust_id", outcome.alias("bought_again"), F.col("chance").alias("probability")))
    return union_all(scored)


def repurchase_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each customer buys again within 180 days, from the raw sales table."""
    return repurchase_prediction(silver_from_source(spark, source_dir, tables=["crm_sales_details"])["crm_sales_details"])
