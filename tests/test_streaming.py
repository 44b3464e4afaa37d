"""Streaming jobs give the batch result, and a restart neither loses nor repeats rows."""

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.plans import silver
from ridgeline.sources import landing
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_table
from ridgeline.streaming import sales as streams


def test_cleanse_stream_resumes_exactly_once(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines").where(F.col("file").startswith("source_crm/sales_details"))
    arrivals, out = fresh_folder(spark, "arrivals"), fresh_folder(spark, "out")
    first, rest = lines.where(F.col("line_no") <= 100), lines.where(F.col("line_no") > 100)
    first.coalesce(1).write.parquet(arrivals, mode="append")
    assert streams.cleanse_sales_stream(spark, arrivals, out).count() > 0
    rest.coalesce(1).write.parquet(arrivals, mode="append")
    result = streams.cleanse_sales_stream(spark, arrivals, out)
    expected = silver.silver_sales(landing.accepted_rows(lines, "crm_sales_details"), keep=["file", "line_no"]).drop(
        "dwh_create_date")
    assert result.count() == expected.count() == result.select("file", "line_no").distinct().count()
    assert result.exceptAll(expected.select(*result.columns)).count() == 0


def test_dedup_stream_matches_distinct(spark, small_dir):
    got = streams.streaming_sales_dedup_job(spark, small_dir)
    raw = read_table(spark, small_dir, "crm_sales_details")
    assert got.count() == raw.distinct().count()
    assert got.exceptAll(raw.distinct()).count() == 0


def test_watermark_drops_only_late_lines(spark):
    # Made-up sales rows arriving in four files; the last holds a line for a long-finished window.
    # Spark drops a line when it is older than the watermark of the batch before its own.
    schema = landing.BRONZE["crm_sales_details"]
    early = [("SO1", "P", 1, 20240101 + d, None, None, 10, 1, 10) for d in range(0, 20)]
    jump = [("SO2", "P", 1, 20240301, None, None, 10, 1, 10)]
    more = [("SO3", "P", 1, 20240302, None, None, 10, 1, 10)]
    late = [("SO4", "P", 1, 20240102, None, None, 99, 1, 99)]
    arrivals, out = fresh_folder(spark, "arrivals"), fresh_folder(spark, "out")
    for rows in (early, jump, more, late):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(arrivals, mode="append")
    stream = streams.table_stream(spark, arrivals, files_per_batch=1)
    windows = {r.window_start: r.total_sales for r in streams.windowed_revenue_stream(spark, stream, out).collect()}
    assert windows[dt.date(2024, 1, 2)] == 10
    # 20 days in January and the two in March, which are still open.
    assert len(windows) == 22


def test_jobs_read_tables_in_one_file_or_many(spark, small_dir):
    raw, lines = (read_table(spark, small_dir, t) for t in ("crm_sales_details", "landing_lines"))
    parts = fresh_folder(spark, "parts")
    raw.repartition(3).write.parquet(f"{parts}/crm_sales_details.parquet")
    lines.repartition(3).write.parquet(f"{parts}/landing_lines.parquet")
    sales = silver.silver_sales(raw).where(F.col("sls_order_dt").isNotNull())
    daily = {(r[0], r[1], r[2]) for r in sales.groupBy("sls_order_dt").agg(F.count(F.lit(1)), F.sum("sls_sales")).collect()}
    accepted = landing.accepted_rows(lines, "crm_sales_details").count()
    for folder in (small_dir, parts):
        assert {tuple(r) for r in streams.streaming_daily_revenue_job(spark, folder).collect()} == daily
        assert streams.streaming_sales_dedup_job(spark, folder).count() == raw.distinct().count()
        assert streams.streaming_sales_cleanse_job(spark, folder).count() == accepted
        # All files arrive at once, so no line is late and every window is there, finished or not.
        windows = streams.streaming_late_sales_watermark_job(spark, folder).collect()
        assert {(r.window_start, r.line_count, r.total_sales) for r in windows} == daily
        assert {r.is_final for r in windows} == {True, False}
