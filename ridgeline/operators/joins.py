"""Lookup joins on business keys compared ignoring case and trailing spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.text import match_key

# A lookup table up to this size goes to every executor; a larger one is joined as Spark chooses.
LOOKUP_BYTES = 256_000_000


def sized_lookup(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if its rows are proven to fit in LOOKUP_BYTES.

    The rows that are looked up then stay where they are.  The table is read once to tell, so it should be stored.  A
    row is taken to need 48 bytes, 16 more per column and its texts twice, as a hash table holds the key again.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in table.dtypes if kind == "string"]
    row = sum(texts, F.lit(0)) * 2 + 48 + 16 * len(table.columns)
    size = table.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= LOOKUP_BYTES else table


def text_key_join(left: DataFrame, right: DataFrame, left_key: Column | str,
                  right_key: Column | str, how: str = "left") -> DataFrame:
    """Join on text keys compared ignoring case and trailing spaces.

    NULL keys never match.  ``right`` should already be projected to the
    columns needed; each matching right row gives one output row.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    l2 = left.withColumn("_lkey", match_key(lk))
    r2 = right.withColumn("_rkey", match_key(rk))
    out = l2.join(r2, F.col("_lkey") == F.col("_rkey"), how)
    drop = ["_lkey"] if how in ("left_semi", "left_anti", "semi", "anti") else ["_lkey", "_rkey"]
    return out.drop(*drop)
