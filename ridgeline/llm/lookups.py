"""Joins of texts with short lists of ids that leave the texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.scratch import fresh_folder

# A list of ids up to this size goes to every executor; a longer one is joined by a shuffle.
MAX_BYTES = 64_000_000


def sized_broadcast(table: DataFrame) -> DataFrame:
    """``table``, written once and marked for broadcast if its rows are proven to fit in MAX_BYTES.

    For tables of numbers and other short values: a row is taken to need 16 bytes and 16 more per column.
    """
    path = fresh_folder(table.sparkSession, "lookup")
    table.write.parquet(path)
    written = table.sparkSession.read.parquet(path)
    small = written.count() * 16 * (1 + len(table.columns)) <= MAX_BYTES
    return F.broadcast(written) if small else written


def without_ids(docs: DataFrame, ids: DataFrame, doc_id: str) -> DataFrame:
    """``docs`` except those whose id is in ``ids``; a document with a NULL id stays."""
    return docs.join(sized_broadcast(ids.select(doc_id).distinct()), doc_id, "left_anti").select(docs.columns)
