"""A folder of versioned Parquet tables with an append-only commit log.

Every write of a table goes to a new folder; the table only switches to it when
a row naming that folder is appended to the commit log.  A failed or
interrupted write therefore never changes what readers see, and earlier
versions stay readable.  Several tables committed in one append switch together.
Work is keyed by a run id, so a restarted run skips what it already committed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


COMMIT_SCHEMA = ("layer string, table_name string, run_id string, path string, "
                 "row_count bigint, committed_at timestamp_ntz")


@dataclass(frozen=True)
class Version:
    layer: str
    table_name: str
    run_id: str
    path: str
    row_count: int


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commit_log"
        # Appending no rows creates the log folder when it is missing and changes nothing otherwise.
        spark.createDataFrame([], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    # ------------------------------------------------------------ writing

    def new_path(self, layer: str, table_name: str, run_id: str) -> str:
        """A fresh folder for one attempt at writing a table version."""
        return f"{self.root}/{layer}/{table_name}/run={run_id}/attempt={uuid.uuid4().hex[:12]}"

    def write(self, layer: str, table_name: str, run_id: str, df: DataFrame,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh folder and return it; nothing is committed yet."""
        path = self.new_path(layer, table_name, run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, versions: list[Version]) -> None:
        """Switch every table in ``versions`` to its new folder in one log append."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(v.layer, v.table_name, v.run_id, v.path, int(v.row_count), now) for v in versions]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def write_counted(self, layer: str, table_name: str, run_id: str, df: DataFrame) -> tuple[str, int]:
        """:meth:`write` that also counts the rows during the same job."""
        seen = Observation(f"{layer}_{table_name}_{uuid.uuid4().hex[:6]}")
        path = self.write(layer, table_name, run_id, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        return path, int(seen.get["rows"])

    def replace(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write new versions of ``tables`` side by side, switch to all of them together and return them as stored."""
        run_id = uuid.uuid4().hex
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            written = dict(zip(tables, pool.map(lambda name: self.write_counted(layer, name, run_id, tables[name]), tables)))
        self.commit([Version(layer, name, run_id, path, rows) for name, (path, rows) in written.items()])
        return {name: self.spark.read.parquet(path) for name, (path, _) in written.items()}

    # ------------------------------------------------------------ reading

    def log(self) -> DataFrame:
        """Every commit so far (empty before the first one)."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)

    def run_versions(self, run_id: str) -> dict[tuple[str, str], Version]:
        """Newest committed version of each (layer, table) written by ``run_id``, in one read."""
        rows = (self.log().where(F.col("run_id") == run_id)
                .orderBy("committed_at", "path").collect())
        return {(r["layer"], r["table_name"]): Version(r["layer"], r["table_name"], r["run_id"], r["path"],
                                                       r["row_count"]) for r in rows}

    def committed(self, layer: str, table_name: str, run_id: str | None = None) -> Version | None:
        """The newest committed version of a table (optionally of one run)."""
        log = self.log().where((F.col("layer") == layer) & (F.col("table_name") == table_name))
        if run_id is not None:
            log = log.where(F.col("run_id") == run_id)
        newest = log.orderBy(F.col("committed_at").desc(), F.col("path").desc()).limit(1).collect()
        if not newest:
            return None
        r = newest[0]
        return Version(r["layer"], r["table_name"], r["run_id"], r["path"], r["row_count"])

    def current(self, layer: str) -> dict[str, list[str]]:
        """The folders that make up every table of ``layer`` now, oldest first.

        These are a table's newest full version and the batches committed to ``<layer>_..._batches`` since.
        """
        log = self.log()
        full = log.where(F.col("layer") == layer).groupBy("table_name").agg(
            F.max(F.struct("committed_at", "path")).alias("full"))
        batches = log.where(F.col("layer").startswith(f"{layer}_") & F.col("layer").endswith("batches"))
        later = batches.join(full, "table_name", "left").where(
            F.col("full").isNull() | (F.col("committed_at") > F.col("full.committed_at")))
        parts = full.select("table_name", "full.*").unionByName(later.select("table_name", "committed_at", "path").distinct())
        found: dict[str, list[str]] = {}
        # One row per batch since a table's last full load.
        for r in parts.orderBy("committed_at", "path").collect():
            found.setdefault(r["table_name"], []).append(r["path"])
        return found

    def read(self, layer: str, table_name: str) -> DataFrame:
        v = self.committed(layer, table_name)
        if v is None:
            raise LookupError(f"no committed version of {layer}.{table_name} under {self.root}")
        return self.spark.read.parquet(v.path)
