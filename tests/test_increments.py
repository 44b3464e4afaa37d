"""Loads lose nothing: missing files fail, and applied batches survive reloads and reruns."""

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import pipeline
from ridgeline.schemas import BRONZE, SILVER_COLUMNS, SOURCE_TABLES
from ridgeline.sources.landing import accepted_rows, delivery_report, landing_table, missing_files
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_sources, read_table
from ridgeline.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _loaded(spark, source_dir):
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    pipeline.adopt_bronze(spark, source_dir, wh, "loaded")
    pipeline.load_silver(spark, pipeline.read_bronze_tables(wh), wh, "loaded")
    return wh


def test_a_missing_file_fails_its_table_and_keeps_its_rows(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    pipeline.load_bronze(spark, lines, wh, "one")
    before = _rows(pipeline.read_bronze(wh, "erp_px_cat_g1v2"))
    lacking = lines.where(~F.col("file").startswith("source_erp/PX_CAT"))
    with pytest.raises(pipeline.LoadError) as failed:
        pipeline.load_bronze(spark, lacking, wh, "two")
    assert {r.table_name: r.status for r in failed.value.report.collect()}["erp_px_cat_g1v2"] == "failed"
    assert before and _rows(pipeline.read_bronze(wh, "erp_px_cat_g1v2")) == before
    with pytest.raises(pipeline.DeliveryError, match="erp_px_cat_g1v2"):
        pipeline.load_bronze(spark, lacking, wh, "three", complete=True)
    assert wh.committed("bronze", "crm_cust_info", "three") is None
    stored = spark.read.parquet(wh.committed("bronze", "erp_px_cat_g1v2").path)
    assert stored.columns == BRONZE["erp_px_cat_g1v2"].names  # source columns only


def test_appended_sales_survive_a_silver_load(spark, small_dir):
    wh = _loaded(spark, small_dir)
    lines = read_table(spark, small_dir, "landing_lines")
    appended = pipeline.append_sales(spark, wh, lines).drop("load_batch")
    expected = _rows(appended)
    pipeline.load_silver(spark, pipeline.read_bronze_tables(wh), wh, "again")
    assert _rows(pipeline.read_silver(wh)["crm_sales_details"].drop("dwh_create_date")) == expected
    assert _rows(pipeline.append_sales(spark, wh, lines).drop("load_batch")) == expected
    # The measure check covers the appended lines too.
    from ridgeline.plans.checks import sales_measures
    good = spark.createDataFrame([("source_crm/sales_details_7.csv", n, line) for n, line in enumerate(
        ["header", "SO1,P,1,20240101,20240105,20240113,,0,5"], 1)], "file string, line_no bigint, line string")
    before = sales_measures(pipeline.read_silver(wh)["crm_sales_details"]).count()
    pipeline.append_sales(spark, wh, good)
    assert sales_measures(pipeline.read_silver(wh)["crm_sales_details"]).count() == before + 1


def test_a_batch_applied_twice_or_reloaded_gives_the_same_warehouse(spark, small_dir):
    wh = _loaded(spark, small_dir)
    lines = read_table(spark, small_dir, "landing_lines")
    first = _rows(pipeline.described_sales(pipeline.refresh_from_batch(spark, lines, wh)))
    silver = {t: _rows(df.drop("dwh_create_date")) for t, df in pipeline.read_silver(wh).items()}
    again = _rows(pipeline.described_sales(pipeline.refresh_from_batch(spark, lines.orderBy(F.desc("line_no")), wh)))
    assert again == first and len(first) > read_table(spark, small_dir, "crm_sales_details").count()
    # Silver made anew from bronze equals silver kept by batches.
    pipeline.load_silver(spark, pipeline.read_bronze_tables(wh), wh, "rebuilt")
    for table, df in pipeline.read_silver(wh).items():
        assert _rows(df.drop("dwh_create_date")) == silver[table], table
    assert spark.newSession().table("fact_sales").count() == len(first)


def test_newer_rows_replace_older_ones_by_key(spark):
    """Made-up customers, ids and products of a loaded warehouse and of a newer extract."""
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    source = fresh_folder(spark, "raw")
    old = {
        "crm_cust_info": [(1, "CK1", "Ann", "Old", "M", "F", "2025-05-05"), (2, "CK2", "Bob", "Old", "S", "M", None)],
        "crm_prd_info": [(10, "BK-RD-P1", "Bike", 5, "R", "2020-01-01 00:00:00", None)],
        "crm_sales_details": [("SO1", "P1", 1, 20240101, 20240105, 20240113, 7, 1, 7)],
        "erp_cust_az12": [("NASCK1", "1980-01-01", "F"), ("ck1 ", "1981-01-01", "F"), (None, "1990-01-01", "M"), ("CK2", None, "M")],
        "erp_loc_a101": [("CK-1", "DE"), ("CK-2", "US")],
        "erp_px_cat_g1v2": [("BK_RD", "Bikes", "Road", "Yes"), ("CO_CH", "Components", "Chains", "Yes")],
    }
    for table, rows in old.items():
        text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                     ", ".join(f"{c} string" for c in BRONZE[table].names))
        text.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE[table].fields]).write.parquet(f"{source}/{table}.parquet")
    files = {
        "source_crm/cust_info_000.csv": ["1,CK1,Anna,New,S,F,2024-01-01", "3,CK3,Cid,New,S,M,2024-01-01", "bad"],
        "source_crm/prd_info_000.csv": ["11,BK-RD-P1,Bike,6,R,2022-01-01,"],
        "source_crm/sales_details_000.csv": ["SO1,P1,1,20240101,20240105,20240113,7,1,7"],
        "source_erp/CUST_AZ12_000.csv": ["CK1,1982-02-02,F"],
        "source_erp/LOC_A101_000.csv": ["CK2,FR", "CK3,Canada"],
        "source_erp/PX_CAT_G1V2.csv": ["bk_rd,Bikes,Street,No"],
    }
    lines = spark.createDataFrame([(f, n, text) for f, made in files.items() for n, text in enumerate(["header", *made], 1)],
                                  "file string, line_no bigint, line string")
    pipeline.adopt_bronze(spark, source, wh, "loaded")
    pipeline.load_silver(spark, pipeline.read_bronze_tables(wh), wh, "loaded")
    pipeline.apply_batch(spark, lines, wh, "newer")
    silver = {t: _rows(df.drop("dwh_create_date")) for t, df in pipeline.read_silver(wh).items()}
    assert [(r[0], r[2]) for r in silver["crm_cust_info"]] == [(1, "Anna"), (2, "Bob"), (3, "Cid")]
    assert [(r[0], str(r[7])) for r in silver["crm_prd_info"]] == [(10, "2021-12-31"), (11, "None")]
    assert len(silver["crm_sales_details"]) == 2
    assert [(r[0], str(r[1])) for r in silver["erp_cust_az12"]] == [
        ("CK1", "1982-02-02"), ("CK2", "None"), (None, "1990-01-01")]
    assert silver["erp_loc_a101"] == [("CK1", "Germany"), ("CK2", "FR"), ("CK3", "Canada")]
    assert [r[:3] for r in silver["erp_px_cat_g1v2"]] == [("CO_CH", "Components", "Chains"), ("bk_rd", "Bikes", "Street")]
    assert [(r.line, r.reason) for r in wh.read("quarantine", "crm_cust_info_batches").collect()] == [("bad", "field_count")]


def test_delivery_report(spark):
    """Made-up deliveries: a missing chunk, a wrong header, a file without a first line and one without a number."""
    header = {t: ",".join(BRONZE[t].names) for t in SOURCE_TABLES}
    rows = [("source_crm/cust_info_000.csv", 1, header["crm_cust_info"].upper() + "\r"), ("source_crm/cust_info_000.csv", 2, "x"),
            ("source_crm/cust_info_1.csv", 1, "other"), ("source_crm/prd_info_0.csv", 1, header["crm_prd_info"]),
            ("source_crm/prd_info_01.csv", 2, "x"), ("source_crm/sales_details_all.csv", 1, header["crm_sales_details"]),
            ("source_crm/sales_details_001.csv", 1, header["crm_sales_details"]),
            ("source_erp/CUST_AZ12_001.csv", 1, header["erp_cust_az12"]), ("elsewhere/x_9.csv", 1, "x")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    assert _rows(delivery_report(lines)) == [
        ("crm_cust_info", 2, 0, 1, 1, "suspect"), ("crm_prd_info", 2, 0, 1, 1, "suspect"),
        ("crm_sales_details", 2, 0, 0, 0, "ready"), ("erp_cust_az12", 1, 1, 0, 0, "incomplete"),
        ("erp_loc_a101", 0, 2, 0, 0, "incomplete"), ("erp_px_cat_g1v2", 0, 1, 0, 0, "incomplete")]
    assert {r.missing_files for r in missing_files(landing_table(lines.limit(0)).names).collect()} == {1}
