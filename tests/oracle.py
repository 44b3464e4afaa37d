"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
          "erp_px_cat_g1v2", "landing_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, source_dir: str) -> list[str]:
    """Problems found; empty when columns and the multiset of rows agree."""
    problems = []
    cols, expected = duckdb_rows(sql, source_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {cols}")
        return problems
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(f"rows differ: {sum(extra.values())} extra, {sum(missing.values())} missing; "
                        f"extra e.g. {list(extra)[:3]} missing e.g. {list(missing)[:3]}")
    return problems
