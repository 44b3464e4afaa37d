"""Positional CSV ingest: acceptance rules, quarantine reasons and the reject limit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import pipeline
from ridgeline.sources import landing
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_table
from ridgeline.sources.warehouse import Warehouse

HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
F1 = "source_crm/cust_info_000.csv"

# Made-up landing lines covering each acceptance rule.
LINES = [
    (F1, 1, HEADER),
    (F1, 2, "1,CK1,Ann,Lee,M,F,2020-01-02"),
    (F1, 3, " 2 ,CK2,\"Bo\",Lee ,S,,2020-02-29"),
    (F1, 4, "3,CK3,Ann,Lee,M,F,2021-02-30"),
    (F1, 5, "4x,CK4,Ann,Lee,M,F,2020-01-02"),
    (F1, 6, ""),
    (F1, 7, "5,CK5,Ann,Lee,M,F,2020-01-02,extra"),
    (F1, 8, "6,CK6," + "x" * 51 + ",Lee,M,F,2020-01-02"),
    ("source_erp/LOC_A101_000.csv", 1, "CID,CNTRY\r"),
    ("source_erp/LOC_A101_000.csv", 2, "CK-1,  \r"),
    ("source_erp/LOC_A101_000.csv", 3, "CK-2,\r"),
    ("source_crm/prd_info_000.csv", 2, "7,AA-BB-P,Name,5,M,2020-01-02 09:30:00,2020-01-03"),
    ("source_crm/prd_info_000.csv", 3, "8,AA-BB-P,Name,5,M,2020-01-02 25:00:00,"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no bigint, line string")


def test_customer_lines(lines):
    ok = {r.line_no: r for r in landing.accepted_rows(lines, "crm_cust_info").collect()}
    assert set(ok) == {2, 3}
    assert ok[3].cst_id == 2 and ok[3].cst_firstname == '"Bo"' and ok[3].cst_lastname == "Lee "
    assert ok[3].cst_gndr is None and ok[3].cst_create_date == dt.date(2020, 2, 29)
    bad = {r.line_no: r.reason for r in landing.rejected_rows(lines, "crm_cust_info").collect()}
    assert bad == {4: "conversion", 5: "conversion", 6: "field_count", 7: "field_count", 8: "conversion"}


def test_crlf_and_spaces(lines):
    rows = {r.line_no: r for r in landing.accepted_rows(lines, "erp_loc_a101").collect()}
    assert rows[2].cntry == "  " and rows[3].cntry is None and rows[2].cid == "CK-1"


def test_timestamps(lines):
    ok = {r.line_no: r for r in landing.accepted_rows(lines, "crm_prd_info").collect()}
    assert ok[2].prd_start_dt == dt.datetime(2020, 1, 2, 9, 30) and ok[2].prd_end_dt == dt.datetime(2020, 1, 3)
    assert 3 not in ok


def test_one_scan_rejects_agree_with_per_table_rejects(spark, lines):
    combined = {(r.file, r.line_no, r.reason) for r in landing.all_rejected_rows(lines).collect()}
    per_table = set()
    for t in ("crm_cust_info", "crm_prd_info", "erp_loc_a101"):
        per_table |= {(r.file, r.line_no, r.reason) for r in landing.rejected_rows(lines, t).collect()}
    assert combined == per_table


def test_every_data_line_lands_exactly_once(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    data = lines.where(F.col("line_no") != 1).select("file", "line_no")
    accepted = None
    for t in landing.BRONZE:
        part = landing.accepted_rows(lines, t).select("file", "line_no")
        accepted = part if accepted is None else accepted.unionByName(part)
    rejected = landing.all_rejected_rows(lines).select("file", "line_no")
    both = accepted.unionByName(rejected)
    assert both.count() == data.count() == both.distinct().count()
    assert both.exceptAll(data).count() == 0


def test_too_many_rejects_fail_the_load(spark):
    # Made-up file with eleven malformed lines.
    rows = [(F1, 1, HEADER)] + [(F1, i, "bad") for i in range(2, 13)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    wh = Warehouse(spark, fresh_folder(spark, "test-wh"))
    with pytest.raises(pipeline.LoadError) as err:
        pipeline.load_bronze(spark, lines, wh, "r1")
    report = {r.table_name: r for r in err.value.report.collect()}
    assert report["crm_cust_info"].status == "failed" and report["crm_cust_info"].rows_rejected == 11
    assert wh.committed("bronze", "crm_cust_info") is None
