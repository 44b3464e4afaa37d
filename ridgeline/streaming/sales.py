"""Structured Streaming jobs over arriving sales data.

Every job checkpoints its progress (and any state) under the output folder and
writes through sinks that are exactly-once across restarts: Spark's file sink
records committed files in its own log, and snapshot sinks skip an epoch that
is already written.  Jobs run with an ``availableNow`` trigger, which processes
everything that has arrived and stops; starting the same job again with the same
folders resumes where it stopped.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.plans.silver import silver_sales
from ridgeline.schemas import BRONZE, DEFAULT_AS_OF, LANDING
from ridgeline.sources.landing import parse_table_lines
from ridgeline.sources.scratch import fresh_folder

SALES_COLUMNS = [f.name for f in BRONZE["crm_sales_details"].fields]


def table_files(source_dir: str, table: str) -> str:
    """A pattern for the stream reader that matches one table, be it a single file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"


def _arriving(spark: SparkSession, schema: StructType, path: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing lines (file, line_no, line) from Parquet files arriving under ``path``."""
    return _arriving(spark, LANDING, path, files_per_batch)


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales rows from Parquet files arriving under ``path``."""
    return _arriving(spark, BRONZE["crm_sales_details"], path, files_per_batch)


def _file_sink(df: DataFrame, out_dir: str, name: str, mode: str = "append"):
    return (df.writeStream.format("parquet").outputMode(mode)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .option("path", f"{out_dir}/{name}")
            .trigger(availableNow=True).start())


def _epoch_sink(df: DataFrame, out_dir: str, name: str, mode: str) -> None:
    """Write each epoch's rows to a folder of its own; a replayed epoch writes another, identical attempt."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.parquet(f"{out_dir}/{name}/epoch={epoch:012d}/attempt={uuid.uuid4().hex[:12]}")

    (df.writeStream.outputMode(mode).foreachBatch(write)
     .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
     .trigger(availableNow=True).start().awaitTermination())


def cleanse_sales_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Parse arriving sales CSV lines, cleanse the accepted ones and append them to silver.

    Accepted lines go to ``<out_dir>/silver`` and rejected ones, with their
    reason, to ``<out_dir>/quarantine``; both are exactly-once file sinks.
    Returns the silver rows written so far.
    """
    lines = landing_stream(spark, landing_dir)
    parsed = parse_table_lines(lines, "crm_sales_details")
    accepted = silver_sales(parsed.where(F.col("reason").isNull()), as_of,
                            keep=["file", "line_no"]).drop("dwh_create_date")
    rejected = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    queries = [_file_sink(accepted, out_dir, "silver"), _file_sink(rejected, out_dir, "quarantine")]
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/silver")


def daily_revenue_stream(spark: SparkSession, sales: DataFrame, out_dir: str,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Running revenue and line counts per order date over a stream of raw sales rows.

    No watermark: a line counts however late it arrives.  The aggregate state
    holds one row per order date, and each epoch writes the full, small result
    as a new snapshot folder; an epoch replayed after a restart writes an
    identical attempt, and readers take one attempt of the newest epoch.
    Returns the newest snapshot.
    """
    cleansed = silver_sales(sales, as_of).where(F.col("sls_order_dt").isNotNull())
    agg = cleansed.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum("sls_sales").cast("long").alias("total_sales"))

    _epoch_sink(agg, out_dir, "snapshots", "complete")
    snapshots = spark.read.parquet(f"{out_dir}/snapshots")
    last = snapshots.agg(F.max("epoch").alias("e")).first()
    last = snapshots.where(F.col("epoch") == last["e"]).agg(
        F.min("attempt").alias("a"), F.max("epoch").alias("e")).first()
    return snapshots.where((F.col("epoch") == last["e"]) & (F.col("attempt") == last["a"])).drop(
        "epoch", "attempt")


def dedup_sales_stream(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """Pass each distinct raw sales row on once, however late a repeat arrives.

    The state keeps every distinct row seen (a RocksDB state store suits large
    volumes); output is an exactly-once file sink.  Returns the rows written.
    """
    distinct = sales.dropDuplicates(SALES_COLUMNS)
    _file_sink(distinct, out_dir, "distinct").awaitTermination()
    return spark.read.parquet(f"{out_dir}/distinct").select(*SALES_COLUMNS)


def windowed_revenue_stream(spark: SparkSession, sales: DataFrame, out_dir: str,
                            delay: str = "30 days", window: str = "1 day",
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue windows over sales event time with a watermark.

    The event time is the cleansed order date.  Lines older than the watermark (latest
    event time seen minus ``delay``) are dropped, which bounds the state.  Each epoch
    writes the windows that it changed.  Returns every window with its newest totals;
    ``is_final`` tells whether the watermark has passed its end, so that it can't change any more.
    """
    cleansed = silver_sales(sales, as_of).where(F.col("sls_order_dt").isNotNull())
    events = cleansed.withColumn("event_time", F.col("sls_order_dt").cast("timestamp"))
    windows = (events.withWatermark("event_time", delay)
               .groupBy(F.window("event_time", window))
               .agg(F.count(F.lit(1)).cast("long").alias("line_count"),
                    F.sum("sls_sales").cast("long").alias("total_sales"))
               .select(F.col("window.start").cast("date").alias("window_start"),
                       F.col("window.end").cast("date").alias("window_end"),
                       "line_count", "total_sales"))
    _epoch_sink(windows, out_dir, "windows", "update")
    newest = (spark.read.parquet(f"{out_dir}/windows").groupBy("window_start", "window_end")
              .agg(F.max_by(F.struct("line_count", "total_sales"), "epoch").alias("totals")))
    latest = F.max("window_start").cast("timestamp")
    watermark = newest.agg((latest - F.expr(f"INTERVAL {delay}")).cast("string")).first()[0]
    return newest.select("window_start", "window_end", "totals.*",
                         (F.col("window_end").cast("timestamp") <= F.lit(watermark).cast("timestamp")).alias("is_final"))


# ---------------------------------------------------------------- jobs over a source folder


def streaming_sales_cleanse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sales lines of the landing files, read as a stream and cleansed into silver."""
    return cleanse_sales_stream(spark, table_files(source_dir, "landing_lines"), fresh_folder(spark, "sales-cleanse"))


def streaming_late_sales_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue windows with a watermark over the raw sales table read as a stream."""
    return windowed_revenue_stream(spark, table_stream(spark, table_files(source_dir, "crm_sales_details")),
                                   fresh_folder(spark, "sales-windows"))


def streaming_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue maintained over the raw sales table read as a stream."""
    return daily_revenue_stream(spark, table_stream(spark, table_files(source_dir, "crm_sales_details")),
                                fresh_folder(spark, "daily-revenue"))


def streaming_sales_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw sales rows passed through a streaming deduplication."""
    return dedup_sales_stream(spark, table_stream(spark, table_files(source_dir, "crm_sales_details")),
                              fresh_folder(spark, "sales-dedup"))
