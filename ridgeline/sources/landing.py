"""Positional CSV ingest of landing lines into typed bronze rows.

Landing files are comma-separated, never quoted, with one header line.  Each
data line is split on every comma; it is accepted when it has exactly as many
fields as its table has columns and every non-empty field converts to its
declared type.  Rejected lines are kept with a reason so they can be
quarantined.  Parsing is a single projection per line, so it runs map-side with
no shuffle and splits across as many tasks as the input has.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.dates import calendar_date
from ridgeline.schemas import BRONZE, LANDING, LANDING_PREFIX, MAX_TEXT, SOURCE_TABLES
from ridgeline.sources.text_files import read_numbered_lines

# Whole numbers: optional surrounding spaces and sign, digits only.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?\z"

REASON_FIELD_COUNT = "field_count"
REASON_CONVERSION = "conversion"


def strip_final_cr(line: Column) -> Column:
    """Remove one final carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def convert_field(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, converts) for one text field; empty text is NULL."""
    value = F.when(raw != F.lit(""), raw)
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        typed = F.when(value.rlike(_INTEGER), F.trim(value).try_cast(data_type))
    elif isinstance(data_type, T.DateType):
        typed = F.when(value.rlike(_DATE), calendar_date(
            F.substring(value, 1, 4), F.substring(value, 6, 2), F.substring(value, 9, 2)))
    elif isinstance(data_type, T.TimestampNTZType):
        has_time = F.length(value) > 10
        typed = F.when(value.rlike(_TIMESTAMP), F.try_make_timestamp_ntz(
            F.substring(value, 1, 4).cast("int"), F.substring(value, 6, 2).cast("int"),
            F.substring(value, 9, 2).cast("int"),
            F.when(has_time, F.substring(value, 12, 2).cast("int")).otherwise(0),
            F.when(has_time, F.substring(value, 15, 2).cast("int")).otherwise(0),
            F.when(has_time, F.substring(value, 18, 2).cast("decimal(8,6)")).otherwise(0)))
    else:
        typed = F.when(F.length(value) <= MAX_TEXT, value)
    return typed, value.isNull() | typed.isNotNull()


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse ``(file, line_no, line)`` rows against ``schema``.

    Returns file, line_no, line, one typed column per schema field and
    ``reason``: NULL for an accepted line, else 'field_count' or 'conversion'.
    Header lines are the caller's business.  The parse runs in three narrow
    projections (split once, convert each field once, then judge the line), which
    keeps every generated method small enough for code generation.
    """
    names = [f.name for f in schema.fields]
    split = lines.select("file", "line_no", "line", F.split(strip_final_cr(F.col("line")), ",", -1).alias("_parts"))
    typed_cols, raw_cols = [], []
    for i, field in enumerate(schema.fields):
        typed, _ = convert_field(F.get(F.col("_parts"), i), field.dataType)
        typed_cols.append(typed.cast(field.dataType).alias(field.name))
        raw_cols.append(F.get(F.col("_parts"), i).alias(f"_raw{i}"))
    converted = split.select("file", "line_no", "line", F.size("_parts").alias("_fields"), *typed_cols, *raw_cols)
    ok_all = F.lit(True)
    for i, name in enumerate(names):
        raw = F.col(f"_raw{i}")
        ok_all = ok_all & (raw.isNull() | (raw == F.lit("")) | F.col(name).isNotNull())
    reason = (F.when(F.col("_fields") != len(names), F.lit(REASON_FIELD_COUNT))
              .when(~ok_all, F.lit(REASON_CONVERSION)))
    return converted.select("file", "line_no", "line", *names, reason.alias("reason"))


def data_lines(lines: DataFrame, table: str) -> DataFrame:
    """The landing lines of ``table``'s files, headers (line 1) left out."""
    return lines.where(F.col("file").startswith(LANDING_PREFIX[table]) & (F.col("line_no") != 1))


def parse_table_lines(lines: DataFrame, table: str) -> DataFrame:
    return parse_lines(data_lines(lines, table), BRONZE[table])


def split_by_outcome(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a parse.

    The count between parse and filter keeps Spark from copying the whole parse into the filter, where the generated
    code would grow beyond what is compiled.
    """
    settled = parsed.observe(f"parsed_{uuid.uuid4().hex}", F.count("reason").alias("rejected"))
    return settled.where(F.col("reason").isNull()), settled.where(F.col("reason").isNotNull())


def accepted_rows(lines: DataFrame, table: str) -> DataFrame:
    """file, line_no and the typed source columns of every accepted line."""
    return split_by_outcome(parse_table_lines(lines, table))[0].select("file", "line_no", *BRONZE[table].names)


def rejected_rows(lines: DataFrame, table: str) -> DataFrame:
    """file, line_no, the stored line and the reason of every rejected line."""
    return split_by_outcome(parse_table_lines(lines, table))[1].select("file", "line_no", "line", "reason")


def all_rejected_rows(lines: DataFrame) -> DataFrame:
    """Rejected data lines of every source table.

    One branch per table, each reading only its own files: on a landing folder
    the branches read disjoint paths, and over a table of lines the file-prefix
    filter is pushed into the scan.  Lines of files that belong to no table are
    left out.
    """
    out = None
    for table in BRONZE:
        part = rejected_rows(lines, table)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- deliveries


@dataclass(frozen=True)
class Landing:
    """A delivery of landing files: the lines that hold each source table's files, and every file's name."""

    lines: dict[str, DataFrame]
    names: DataFrame

    def file_counts(self) -> dict[str, int]:
        """Number of landing files of each source table."""
        counts = self.names.groupBy(source_table().alias("table_name")).agg(F.countDistinct("file").alias("files"))
        found = {r["table_name"]: r["files"] for r in counts.collect()}
        return {t: found.get(t, 0) for t in SOURCE_TABLES}


def source_table(file: str = "file") -> Column:
    """The source table that a landing file belongs to, by the beginning of its path; NULL for other files."""
    return F.coalesce(*[F.when(F.col(file).startswith(prefix), t) for t, prefix in LANDING_PREFIX.items()])


def landing_table(lines: DataFrame) -> Landing:
    """Landing files given as one table of numbered lines."""
    return Landing({t: lines for t in SOURCE_TABLES}, lines.select("file").distinct())


def landing_folder(spark: SparkSession, folder: str) -> Landing:
    """Landing CSV files in a folder (``source_crm/...``, ``source_erp/...``).

    Each source table reads its own files only; a table without any has no lines.
    """
    folder = folder.rstrip("/")
    lines, names = {}, []
    for table, prefix in LANDING_PREFIX.items():
        try:
            lines[table] = read_numbered_lines(spark, f"{folder}/{prefix}*", base=folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            lines[table] = spark.createDataFrame([], LANDING)
        # Names come from the listing; no line is read.
        names += [(prefix + path.rsplit(prefix, 1)[1],) for path in lines[table].inputFiles()]
    return Landing(lines, spark.createDataFrame(names, "file string"))


def delivery_report(lines: DataFrame) -> DataFrame:
    """Whether every source delivered all its files with the expected header.

    Extracts come in numbered chunks: a number that any source delivered is expected from all of them; the category
    table is one file.  One row per source table: files, missing_files, wrong_headers (files whose first line is
    absent or does not name the table's columns in order), data_lines and status ('incomplete' if files are missing,
    else 'suspect' if a header is wrong, else 'ready').
    """
    named = lines.withColumn("table_name", source_table()).where(F.col("table_name").isNotNull())
    header = F.lower(F.regexp_replace("line", r"\r\z", ""))
    expected = F.coalesce(*[F.when(F.col("table_name") == t, ",".join(schema.names).lower()) for t, schema in BRONZE.items()])
    files = named.groupBy("table_name", "file").agg(
        F.coalesce(F.bool_or((F.col("line_no") == 1) & (header == expected)), F.lit(False)).alias("right_header"),
        F.count_if(F.col("line_no") != 1).alias("lines"))
    missing = missing_files(files)
    counts = files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("right_header")).alias("wrong_headers"),
        F.sum("lines").alias("data_lines"))
    report = missing.join(counts, "table_name", "left").na.fill(0)
    status = (F.when(F.col("missing_files") > 0, "incomplete").when(F.col("wrong_headers") > 0, "suspect").otherwise("ready"))
    return report.select("table_name", "files", "missing_files", "wrong_headers", "data_lines", status.alias("status"))


def missing_files(names: DataFrame) -> DataFrame:
    """(table_name, missing_files) of every source table, from one row per delivered ``file``."""
    single = "erp_px_cat_g1v2"
    # Chunk numbers are compared without leading zeros; a name without one is chunk 0.
    chunk = F.ltrim(F.regexp_extract("file", r"_([0-9]+)\.csv\z", 1), F.lit("0"))
    table = source_table()
    found = names.select(table.alias("t"), chunk.alias("chunk")).agg(
        F.greatest(F.countDistinct(F.when(F.col("t") != single, F.col("chunk"))), F.lit(1)).alias("expected"),
        *[F.countDistinct(F.when(F.col("t") == t, F.col("chunk"))).alias(t) for t in SOURCE_TABLES])
    return found.select(F.inline(F.array(*[F.struct(
        F.lit(t).alias("table_name"),
        F.greatest((F.lit(1) if t == single else F.col("expected")) - F.col(t), F.lit(0)).cast("long").alias("missing_files"))
        for t in SOURCE_TABLES])))
