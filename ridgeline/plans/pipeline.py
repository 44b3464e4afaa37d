"""Warehouse loads: landing CSV lines to bronze, bronze to silver, silver to gold.

Each load writes new table versions into a :class:`Warehouse` and commits them;
a run id names the run, so a restarted run skips the tables it already
committed and produces the same tables.  Loads report one row per table.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import match_key, remove_all, strip_prefix
from ridgeline.operators.history import newest_batch_rows
from ridgeline.operators.joins import sized_lookup
from ridgeline.plans.checks import gold_quality_report, silver_quality_report
from ridgeline.plans.gold import Gold, build_gold
from ridgeline.plans.silver import BUILDERS, build_silver, silver_customers, silver_products, silver_sales
from ridgeline.schemas import BRONZE, DEFAULT_AS_OF, GOLD_COLUMNS, SILVER, SILVER_COLUMNS, SOURCE_TABLES
from ridgeline.sources.catalog import publish_build
from ridgeline.sources.landing import (Landing, accepted_rows, all_rejected_rows, data_lines, landing_folder, landing_table,
                                       missing_files, parse_table_lines, split_by_outcome)
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import conform, read_sources, read_table
from ridgeline.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

# A file with more rejected lines than this fails its table's load.
MAX_REJECTS_PER_FILE = 10

BRONZE_REPORT = "table_name string, files bigint, rows_loaded bigint, rows_rejected bigint, status string, seconds double"
SILVER_REPORT = "table_name string, rows_written bigint, status string, seconds double"

# What tells that a later extract's row takes the place of earlier ones, in bronze and in silver.  Sales
# lines and product versions only ever add to the earlier ones.
def bronze_key(table: str) -> Column | None:
    return {"crm_cust_info": lambda: F.col("cst_id"),
            "erp_cust_az12": lambda: match_key(strip_prefix("cid", "NAS")),
            "erp_loc_a101": lambda: match_key(remove_all("cid", "-")),
            "erp_px_cat_g1v2": lambda: match_key("id")}.get(table, lambda: None)()


def silver_key(table: str) -> Column | None:
    return {"crm_cust_info": lambda: F.col("cst_id"), "erp_cust_az12": lambda: match_key("cid"),
            "erp_loc_a101": lambda: match_key("cid"), "erp_px_cat_g1v2": lambda: match_key("id")}.get(table, lambda: None)()


class LoadError(RuntimeError):
    """A load stopped at a failing table; ``report`` holds the rows written so far."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def new_run_id() -> str:
    return f"{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- bronze


def _quarantine(wh: Warehouse, name: str, run_id: str, rejected: DataFrame) -> Version:
    """Write rejected lines with their file, line number and reason; nothing is committed."""
    rejected = rejected.select("file", "line_no", "line", "reason")
    return Version("quarantine", name, run_id, *wh.write_counted("quarantine", name, run_id, rejected))


def stage_table(spark: SparkSession, lines: DataFrame, wh: Warehouse, run_id: str, table: str,
                files: int, max_rejects: int | None = None) -> dict:
    """Write one table's accepted rows and rejected lines to new folders; nothing is committed.

    The lines are parsed once for each, so accepted rows are written once, as bronze holds them: with the source
    columns only.  The result's versions are what may switch.  The quarantine always may; the table may not if it
    has no landing file or, with ``max_rejects``, a file with more rejected lines.
    """
    start = time.perf_counter()
    accepted, rejected = split_by_outcome(parse_table_lines(lines, table))
    quarantine = _quarantine(wh, table, run_id, rejected)
    worst = 0
    if max_rejects is not None and quarantine.row_count > max_rejects:
        worst = spark.read.parquet(quarantine.path).groupBy("file").count().agg(F.max("count")).first()[0]
    accepted = accepted.select(*BRONZE[table].names)
    error = ("has no landing file" if not files else "rejected too many lines" if worst > (max_rejects or 0) else None)
    if error:
        loaded, versions = accepted.count(), [quarantine]
    else:
        path, loaded = wh.write_counted("bronze", table, run_id, accepted)
        versions = [Version("bronze", table, run_id, path, loaded), quarantine]
    return dict(table_name=table, files=files, rows_loaded=loaded, rows_rejected=quarantine.row_count, error=error,
                status="failed" if error else "loaded", seconds=time.perf_counter() - start, versions=versions)


def _already_loaded(table: str, done: dict, files: dict[str, int]) -> dict:
    rejected = done.get(("quarantine", table))
    return dict(table_name=table, files=files[table], rows_loaded=done[("bronze", table)].row_count,
                rows_rejected=rejected.row_count if rejected else 0, status="loaded", seconds=0.0, versions=[])


def ingest_table(spark: SparkSession, lines: DataFrame, wh: Warehouse, run_id: str, table: str) -> DataFrame:
    """Load one table's accepted landing lines and quarantine the rejected ones, however many.

    Returns the accepted rows with their file and line number.
    """
    row = stage_table(spark, lines, wh, run_id, table, landing_table(lines).file_counts()[table])
    wh.commit(row["versions"])
    return accepted_rows(lines, table)


def read_bronze(wh: Warehouse, table: str, folders: list[str] | None = None) -> DataFrame:
    """The rows of a bronze table: its last full load and the batches since, a batch's rows before older ones."""
    folders = folders or wh.current("bronze").get(table)
    if not folders:
        raise LookupError(f"no committed bronze {table}")
    parts = [wh.spark.read.schema(BRONZE[table]).parquet(path) for path in folders]
    return newest_batch_rows(parts, bronze_key(table))


def adopt_bronze(spark: SparkSession, source_dir: str, wh: Warehouse, run_id: str) -> None:
    """Take the raw tables in ``source_dir`` as the loaded bronze tables, where they stand."""
    wh.commit([Version("bronze", t, run_id, f"{source_dir.rstrip('/')}/{t}.parquet", read_table(spark, source_dir, t).count())
               for t in SOURCE_TABLES])


class DeliveryError(RuntimeError):
    """A delivery lacks landing files; nothing was loaded."""


def check_delivery(landing: Landing) -> None:
    """Raise :class:`DeliveryError` unless every source delivered all its files."""
    gaps = {r["table_name"]: r["missing_files"] for r in missing_files(landing.names).where("missing_files > 0").collect()}
    if gaps:
        raise DeliveryError("landing files missing: " + ", ".join(f"{t} ({n})" for t, n in sorted(gaps.items())))


def load_bronze(spark: SparkSession, landing: DataFrame | Landing, wh: Warehouse, run_id: str,
                complete: bool = False) -> DataFrame:
    """Reload all six bronze tables from landing files as a full refresh.

    ``landing`` is a table of numbered lines or a :class:`Landing`.  With ``complete``, nothing is loaded unless every
    source delivered all its files.  Tables are staged concurrently and switched in table order.  The load stops at
    the first table without a landing file or with a file over the reject limit: earlier tables are switched, that
    table and later ones keep their content, its report row says 'failed', the report is written, and
    :class:`LoadError` is raised.
    """
    landing = landing_table(landing) if isinstance(landing, DataFrame) else landing
    if complete:
        check_delivery(landing)
    done, files = wh.run_versions(run_id), landing.file_counts()
    pending = [t for t in SOURCE_TABLES if ("bronze", t) not in done]
    # The tables are independent: stage them concurrently, then switch them in order.
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        staged = dict(zip(pending, pool.map(lambda t: stage_table(
            spark, landing.lines[t], wh, run_id, t, files[t], MAX_REJECTS_PER_FILE), pending)))
    rows = []
    for table in SOURCE_TABLES:
        row = staged[table] if table in staged else _already_loaded(table, done, files)
        rows.append(row)
        if row["versions"]:
            wh.commit(row["versions"])
        if row["status"] == "failed":
            report = _write_report(spark, wh, "load_bronze", run_id, rows, BRONZE_REPORT)
            raise LoadError(f"bronze load of {table} failed: it {row['error']}", report)
    return _write_report(spark, wh, "load_bronze", run_id, rows, BRONZE_REPORT)


def _write_report(spark: SparkSession, wh: Warehouse, name: str, run_id: str, rows: list[dict],
                  schema: str) -> DataFrame:
    fields = [f.split()[0] for f in schema.split(", ")]
    df = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)
    path = wh.write("reports", name, run_id, df.coalesce(1))
    wh.commit([Version("reports", name, run_id, path, len(rows))])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- silver


def load_silver(spark: SparkSession, bronze: dict[str, DataFrame], wh: Warehouse, run_id: str,
                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the six silver tables with one ``as_of``, stopping at the first failure.

    Each silver table reads one bronze table, so the tables are written
    concurrently into new folders; they are then switched in table order.  At
    the first failed table the report is written and :class:`LoadError` raised;
    earlier tables stay switched and later ones are not.
    """
    total = time.perf_counter()
    done = wh.run_versions(run_id)
    pending = [t for t in SOURCE_TABLES if ("silver", t) not in done]

    def build(table: str) -> dict:
        start = time.perf_counter()
        try:
            rows = conform(BUILDERS[table](bronze[table], as_of), SILVER[table])
            path, n = wh.write_counted("silver", table, run_id, rows)
            return dict(table_name=table, rows_written=n, status="loaded", path=path, error=None,
                        seconds=time.perf_counter() - start)
        except Exception as exc:
            return dict(table_name=table, rows_written=None, status="failed", error=exc,
                        seconds=time.perf_counter() - start)

    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        built = dict(zip(pending, pool.map(build, pending)))
    rows = []
    for table in SOURCE_TABLES:
        if table not in built:
            rows.append(dict(table_name=table, rows_written=done[("silver", table)].row_count,
                             status="loaded", seconds=0.0))
            continue
        row = built[table]
        rows.append(row)
        if row["status"] == "failed":
            report = _write_report(spark, wh, "load_silver", run_id, rows, SILVER_REPORT)
            raise LoadError(f"silver load of {table} failed: {row['error']}", report) from row["error"]
        wh.commit([Version("silver", table, run_id, row["path"], row["rows_written"])])
    log.info("silver load %s took %.1f s in total", run_id, time.perf_counter() - total)
    return _write_report(spark, wh, "load_silver", run_id, rows, SILVER_REPORT)


def read_bronze_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every bronze table as it stands, batches included."""
    folders = wh.current("bronze")
    return {t: read_bronze(wh, t, folders.get(t)) for t in SOURCE_TABLES}


def read_silver(wh: Warehouse) -> dict[str, DataFrame]:
    """Every silver table as it stands: its last full load and the batches since."""
    folders = wh.current("silver")
    missing = [t for t in SOURCE_TABLES if t not in folders]
    if missing:
        raise LookupError(f"no committed silver {', '.join(missing)} under {wh.root}")
    return {t: newest_batch_rows([wh.spark.read.parquet(path).select(*SILVER_COLUMNS[t]) for path in folders[t]],
                                 silver_key(t)) for t in SOURCE_TABLES}


# ---------------------------------------------------------------- gold


def load_gold(spark: SparkSession, silver: dict[str, DataFrame], wh: Warehouse, run_id: str) -> dict[str, Version]:
    """Build and write the star schema; its three objects are committed together."""
    done = wh.run_versions(run_id)
    if all(("gold", name) in done for name in GOLD_COLUMNS):
        return {name: done[("gold", name)] for name in GOLD_COLUMNS}
    gold = build_gold(silver)
    objects = gold.objects()
    with ThreadPoolExecutor(max_workers=len(objects)) as pool:
        new = list(pool.map(lambda name: Version("gold", name, run_id, *wh.write_counted("gold", name, run_id, objects[name])),
                            objects))
    wh.commit(new)
    return {v.table_name: v for v in new}


def read_gold(wh: Warehouse) -> Gold:
    return Gold(*[wh.read("gold", name).select(*GOLD_COLUMNS[name]) for name in GOLD_COLUMNS])


def publish_gold(spark: SparkSession, silver: dict[str, DataFrame], wh: Warehouse, run_id: str,
                 names: dict[str, str] | None = None) -> DataFrame:
    """Build and commit the three gold objects and make them queryable by name, switched as one.

    ``names`` maps objects to other names than their own.  Every session of the catalog sees them, and no query
    sees objects of different builds (see :func:`ridgeline.sources.catalog.publish_build`).
    """
    return _publish(spark, wh, load_gold(spark, silver, wh, run_id), run_id, names)


def _publish(spark: SparkSession, wh: Warehouse, versions: dict[str, Version], run_id: str,
             names: dict[str, str] | None = None) -> DataFrame:
    names = names or {}
    publish_build(spark, f"{run_id}-{uuid.uuid4().hex[:8]}", {names.get(n, n): versions[n].path for n in GOLD_COLUMNS},
                  f"{wh.root}/catalog")
    return spark.createDataFrame([(n, versions[n].row_count) for n in GOLD_COLUMNS],
                                 "object_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, landing: DataFrame | Landing, wh: Warehouse, run_id: str,
                      as_of: datetime = DEFAULT_AS_OF, complete: bool = False) -> DataFrame:
    """Landing files to bronze, silver and gold; rerunning ``run_id`` resumes where it stopped."""
    load_bronze(spark, landing, wh, run_id, complete)
    done = wh.run_versions(run_id)
    bronze = {t: spark.read.parquet(done[("bronze", t)].path).select(*[f.name for f in BRONZE[t].fields])
              for t in SOURCE_TABLES}
    load_silver(spark, bronze, wh, run_id, as_of)
    # Gold reads this run's own silver, also when another run has finished since.
    done = wh.run_versions(run_id)
    silver = {t: spark.read.parquet(done[("silver", t)].path).select(*SILVER_COLUMNS[t]) for t in SOURCE_TABLES}
    gold_counts = {n: v.row_count for n, v in load_gold(spark, silver, wh, run_id).items()}
    rows = [("bronze", t, done[("bronze", t)].row_count) for t in SOURCE_TABLES]
    rows += [("silver", t, done[("silver", t)].row_count) for t in SOURCE_TABLES]
    rows += [("gold", n, gold_counts[n]) for n in GOLD_COLUMNS]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- incremental loads


def batch_id_of(lines: DataFrame) -> str:
    """A name for a batch of landing lines that depends on its content only, not on the order of its rows."""
    r = lines.agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(file, line_no, line))").alias("x")).first()
    return f"lines-{r['n']}-{(r['x'] or 0) & (2**64 - 1):016x}"


def apply_batch(spark: SparkSession, lines: DataFrame, wh: Warehouse, batch_id: str, as_of: datetime = DEFAULT_AS_OF,
                tables: Sequence[str] = SOURCE_TABLES) -> None:
    """Add a newer, partial extract to the bronze and silver ``tables`` without rewriting what they hold.

    Each table's lines are parsed once; accepted rows become a batch of the bronze table and, cleansed, of the silver
    table, and rejected lines are quarantined.  Readers put the batch's rows before older ones with the same key.
    Only silver products are written in full, as their validity dates run across old and new rows.  Everything is
    committed in one step, which also records the batch: a batch applied before, or stopped half-way and started
    again, adds its rows exactly once.  A later full silver load reads the batches from bronze.
    """
    if wh.run_versions(batch_id):
        return
    bronze = wh.current("bronze")

    def stage(table: str) -> list[Version]:
        parsed = parse_table_lines(lines, table)
        parsed = spark.read.schema(parsed.schema).parquet(wh.write("staged", table, batch_id, parsed))
        new = parsed.where(F.col("reason").isNull())
        raw = wh.write_counted("bronze_batches", table, batch_id, new.select(*BRONZE[table].names))
        versions = [Version("bronze_batches", table, batch_id, *raw),
                    _quarantine(wh, f"{table}_batches", batch_id, parsed.where(F.col("reason").isNotNull()))]
        if table == "crm_prd_info":
            layer, rows = "silver", silver_products(read_bronze(wh, table, [*bronze.get(table, []), raw[0]]), as_of)
        elif table == "crm_sales_details":
            layer = "silver_batches"
            rows = silver_sales(new, as_of, keep=["file"]).withColumnRenamed("file", "load_batch")
        else:
            layer, rows = "silver_batches", BUILDERS[table](new, as_of)
        return [*versions, Version(layer, table, batch_id, *wh.write_counted(layer, table, batch_id, rows))]

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        wh.commit([version for versions in pool.map(stage, tables) for version in versions])


def upsert_customers(spark: SparkSession, wh: Warehouse, batch_lines: DataFrame, batch_id: str,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge a customer extract into silver customers: batch rows replace matched ids.

    See :func:`apply_batch`; returns the merged table.
    """
    apply_batch(spark, batch_lines, wh, batch_id, as_of, ["crm_cust_info"])
    parts = [spark.read.parquet(path).select(*SILVER_COLUMNS["crm_cust_info"]) for path in wh.current("silver")["crm_cust_info"]]
    return newest_batch_rows(parts, silver_key("crm_cust_info"))


SALES_BATCH_COLUMNS = [c for c in SILVER_COLUMNS["crm_sales_details"] if c != "dwh_create_date"] + ["load_batch"]


def append_sales(spark: SparkSession, wh: Warehouse, batch_lines: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append each sales landing file, cleansed, to silver sales exactly once.

    Every file is one batch named by its path.  Files applied since the last full bronze load are left
    out before anything is written; the rest are parsed and written in one pass
    into one folder, and all of its batches are committed together.  Their rows are committed to
    bronze in the same step, so a later silver load keeps them.
    """
    log = wh.log().where(F.col("table_name") == "crm_sales_details")
    last_load = log.where(F.col("layer") == "bronze").agg(F.max("committed_at")).first()[0]
    applied = log.where(F.col("layer") == "silver_sales_batches")
    if last_load is not None:
        applied = applied.where(F.col("committed_at") > F.lit(last_load))
    lines = data_lines(batch_lines, "crm_sales_details").join(applied.select(F.col("run_id").alias("file")), "file", "left_anti")
    parsed = parse_table_lines(lines, "crm_sales_details")
    attempt = uuid.uuid4().hex[:8]
    parsed = spark.read.schema(parsed.schema).parquet(wh.write("staged", "crm_sales_details", attempt, parsed))
    # One small row per batch (landing file), also for a file without any accepted line.
    counts = parsed.groupBy("file").agg(F.count_if(F.col("reason").isNull()).alias("n")).collect()
    if counts:
        accepted = parsed.where(F.col("reason").isNull())
        cleansed = silver_sales(accepted, as_of, keep=["file"]).withColumnRenamed("file", "load_batch")
        stage = wh.write("silver_sales_batches", "stage", attempt, cleansed)
        raw = wh.write_counted("bronze_batches", "crm_sales_details", attempt,
                            accepted.select(*BRONZE["crm_sales_details"].names))
        # Every batch written by this call lives in one folder and switches in one commit.
        wh.commit([Version("silver_sales_batches", "crm_sales_details", r["file"], stage, r["n"]) for r in counts]
                  + [Version("bronze_batches", "crm_sales_details", attempt, *raw),
                     _quarantine(wh, "crm_sales_details_batches", attempt, parsed.where(F.col("reason").isNotNull()))])
    return read_sales_batches(spark, wh).select(*SALES_BATCH_COLUMNS)


def start_sales_table(spark: SparkSession, wh: Warehouse, raw_sales: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF) -> None:
    """Load silver sales in full unless the warehouse has them already."""
    if wh.committed("silver", "crm_sales_details") is None:
        wh.replace("silver", {"crm_sales_details": silver_sales(raw_sales, as_of)})


def read_sales_batches(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Silver sales: the last full load as batch 'initial' and the batches appended since."""
    folders = wh.current("silver").get("crm_sales_details")
    if not folders or wh.committed("silver", "crm_sales_details") is None:
        raise LookupError(f"no committed silver sales under {wh.root}")
    sales = spark.read.parquet(folders[0]).withColumn("load_batch", F.lit("initial"))
    return sales.unionByName(spark.read.parquet(*folders[1:])) if folders[1:] else sales


def refresh_from_batch(spark: SparkSession, lines: DataFrame, wh: Warehouse, batch_id: str | None = None,
                       as_of: datetime = DEFAULT_AS_OF) -> Gold:
    """Bring a newer, partial extract into a loaded warehouse: bronze, silver, and gold rebuilt and published.

    A batch is known by ``batch_id`` or, without one, by its content.  Applying it again changes nothing; gold is
    built anew only when silver has changed since the last build.
    """
    apply_batch(spark, lines, wh, batch_id or batch_id_of(lines), as_of)
    times = wh.log().agg(F.max(F.when(F.col("layer").startswith("silver"), F.col("committed_at"))).alias("silver"),
                         F.max(F.when(F.col("layer") == "gold", F.col("committed_at"))).alias("gold")).first()
    if times["gold"] is None or times["gold"] < times["silver"]:
        run_id = new_run_id()
        _publish(spark, wh, load_gold(spark, read_silver(wh), wh, run_id), run_id)
    return read_gold(wh)


def described_sales(gold: Gold) -> DataFrame:
    """Every row of the fact with what its dimension rows say: product number, category, customer id and country.

    Products go to the sales (see :func:`sized_lookup`), and last, so that a shuffle for customers moves none of their texts.
    """
    products = sized_lookup(gold.dim_products.select("product_key", "product_number", "category"))
    customers = gold.dim_customers.select("customer_key", "customer_id", "country")
    return gold.fact_sales.join(customers, "customer_key", "left").join(products, "product_key", "left").select(
        "order_number", "order_date", "sales_amount", "quantity", "price", "product_number", "category", "customer_id",
        "country")


# ---------------------------------------------------------------- jobs over a source folder


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, "warehouse"))


def _ingest_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return ingest_table(spark, read_table(spark, source_dir, "landing_lines"), _fresh_warehouse(spark), new_run_id(), table)
    job.__name__ = f"ingest_{table}_job"
    job.__doc__ = (f"Parse the landing lines of {table} into typed bronze rows, quarantine the "
                   "rejected lines and return the accepted rows with file and line number.")
    return job


ingest_cust_info_csv_job = _ingest_job("crm_cust_info")
ingest_prd_info_csv_job = _ingest_job("crm_prd_info")
ingest_sales_details_csv_job = _ingest_job("crm_sales_details")
ingest_cust_az12_csv_job = _ingest_job("erp_cust_az12")
ingest_loc_a101_csv_job = _ingest_job("erp_loc_a101")
ingest_px_cat_g1v2_csv_job = _ingest_job("erp_px_cat_g1v2")


def csv_rejected_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected landing data line with its reason, written to a quarantine table."""
    wh = _fresh_warehouse(spark)
    run_id = new_run_id()
    rejected = all_rejected_rows(read_table(spark, source_dir, "landing_lines"))
    path = wh.write("quarantine", "landing_lines", run_id, rejected)
    wh.commit([Version("quarantine", "landing_lines", run_id, path, spark.read.parquet(path).count())])
    return wh.read("quarantine", "landing_lines")


def load_bronze_from_files(spark: SparkSession, landing_dir: str, wh: Warehouse, run_id: str,
                           complete: bool = False) -> DataFrame:
    """Full bronze reload from a landing folder of CSV files; every table reads its own files only."""
    return load_bronze(spark, landing_folder(spark, landing_dir), wh, run_id, complete)


def load_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full bronze reload from the landing lines; returns the load report."""
    return load_bronze(spark, read_table(spark, source_dir, "landing_lines"), _fresh_warehouse(spark), new_run_id())


def load_silver_job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver rebuilt from the six raw tables taken as bronze; returns the load report."""
    return load_silver(spark, read_sources(spark, source_dir), _fresh_warehouse(spark), new_run_id(), as_of)


def warehouse_refresh_job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """End-to-end refresh from the landing lines; returns row counts per layer and table."""
    return warehouse_refresh(spark, read_table(spark, source_dir, "landing_lines"),
                             _fresh_warehouse(spark), new_run_id(), as_of)


def publish_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold built from the six raw tables and published as views; returns row counts."""
    silver = build_silver(read_sources(spark, source_dir))
    return publish_gold(spark, silver, _fresh_warehouse(spark), new_run_id())


def silver_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver check suite over silver built from the raw tables, written as a table."""
    wh = _fresh_warehouse(spark)
    run_id = new_run_id()
    report = silver_quality_report(build_silver(read_sources(spark, source_dir)))
    wh.commit([Version("reports", "silver_quality", run_id, *wh.write_counted("reports", "silver_quality", run_id, report.coalesce(1)))])
    return wh.read("reports", "silver_quality")


def gold_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold, then run the gold check suite over the published objects."""
    wh = _fresh_warehouse(spark)
    run_id = new_run_id()
    names = {n: n for n in GOLD_COLUMNS}
    publish_gold(spark, build_silver(read_sources(spark, source_dir)), wh, run_id, names)
    published = Gold(*[spark.table(names[n]) for n in GOLD_COLUMNS])
    report = gold_quality_report(spark, published, names)
    wh.commit([Version("reports", "gold_quality", run_id, *wh.write_counted("reports", "gold_quality", run_id, report.coalesce(1)))])
    return wh.read("reports", "gold_quality")


def incremental_customer_upsert_job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver customers from the raw table, merged with the landing customer extract."""
    wh = _fresh_warehouse(spark)
    wh.replace("silver", {"crm_cust_info": silver_customers(read_table(spark, source_dir, "crm_cust_info"), as_of)})
    return upsert_customers(spark, wh, read_table(spark, source_dir, "landing_lines"), "landing", as_of)


def incremental_sales_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales from the raw table plus each landing sales file appended once."""
    wh = _fresh_warehouse(spark)
    start_sales_table(spark, wh, read_table(spark, source_dir, "crm_sales_details"))
    return append_sales(spark, wh, read_table(spark, source_dir, "landing_lines"))


def incremental_warehouse_refresh_job(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The raw tables as a loaded warehouse, refreshed from the landing lines; returns the described sales fact."""
    wh = _fresh_warehouse(spark)
    adopt_bronze(spark, source_dir, wh, "loaded")
    load_silver(spark, read_bronze_tables(wh), wh, "loaded", as_of)
    return described_sales(refresh_from_batch(spark, read_table(spark, source_dir, "landing_lines"), wh, as_of=as_of))
