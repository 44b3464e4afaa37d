"""The command line runs a job and a full refresh."""

import os

from ridgeline.__main__ import main
from ridgeline.sources.scratch import fresh_folder
from ridgeline.sources.tables import read_table


def test_run_writes_job_output(spark, small_dir):
    out = fresh_folder(spark, "cli-out")
    assert main(["run", "order_fulfilment_times", "--source-dir", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 7


def test_refresh_from_csv_files(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "cli-landing")
    files = {}
    for r in read_table(spark, small_dir, "landing_lines").collect():
        files.setdefault(r.file, []).append((r.line_no, r.line))
    for name, rows in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", newline="") as handle:
            handle.write("\n".join(line for _, line in sorted(rows)) + "\n")
    warehouse = fresh_folder(spark, "cli-warehouse")
    assert main(["refresh", "--landing", root, "--warehouse", warehouse, "--run-id", "r1",
                 "--as-of", "2026-03-04T05:06:07"]) == 0
    from ridgeline.sources.warehouse import Warehouse
    wh = Warehouse(spark, warehouse)
    assert wh.committed("gold", "fact_sales", "r1") is not None
    stamps = wh.read("silver", "crm_sales_details").select("dwh_create_date").distinct().collect()
    assert [str(r[0]) for r in stamps] == ["2026-03-04 05:06:07"]
