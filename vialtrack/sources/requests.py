"""Request files and uploaded key lists.

Requests arrive as files of lines; ``request_line`` holds one row per line
with ``batch_id`` naming the file and ``line_id`` ordering lines within and
across files.  Serum and plasma files carry a patient number and a requested
draw date (plasma also a count); cohort files list patient numbers and delete
files list inventory ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.functions import (
    is_whole_number,
    iso_date,
    rtrim_spaces,
    whole_number_or_fail,
)

PULL_KINDS = ("serum", "plasma")
KEY_LIST_KINDS = ("cohort", "delete")

# Header names of an uploaded request CSV.  The patient number column is
# called StudyNum in the files.
CSV_KEY_COLUMN = "StudyNum"
CSV_DATE_COLUMN = "lbCollectionDate"
CSV_COUNT_COLUMN = "Count"


def read_request_csv(
    spark: SparkSession, path: str, kind: str, batch_id: int
) -> DataFrame:
    """Read one uploaded request CSV into ``request_line`` rows.

    Columns are found by header name, in any order, and other columns are
    ignored.  Values are kept as text exactly as written: no whitespace is
    trimmed and quotes are escaped by doubling.  Line order is kept as
    ``line_id``, also where a long file is read in several splits.  Files of
    different ``batch_id`` (0 to 32767) never share a ``line_id``.
    """
    if kind not in PULL_KINDS:
        raise ValueError(f"unknown request kind {kind!r}")
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    needed = [CSV_KEY_COLUMN, CSV_DATE_COLUMN] + ([CSV_COUNT_COLUMN] if kind == "plasma" else [])
    missing = [c for c in needed if c not in raw.columns]
    if missing:
        raise ValueError(f"request file {path} lacks columns {missing}")
    count = F.col(CSV_COUNT_COLUMN) if kind == "plasma" else F.lit(None).cast("string")
    ordered = raw.withColumn("_pos", F.monotonically_increasing_id())
    return ordered.select(
        (F.shiftleft(F.lit(batch_id).cast("long"), 48) + F.col("_pos")).alias("line_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(kind).alias("kind"),
        F.col(CSV_KEY_COLUMN).alias("key_text"),
        F.col(CSV_DATE_COLUMN).alias("date_text"),
        count.alias("count_text"),
    )


def read_key_file(spark: SparkSession, path: str, kind: str, batch_id: int) -> DataFrame:
    """Read an uploaded list of patient numbers ('cohort') or inventory ids ('delete') into ``request_line`` rows.

    The file has one key per line and no header; empty lines do not count.
    """
    if kind not in KEY_LIST_KINDS:
        raise ValueError(f"unknown key list kind {kind!r}")
    none = F.lit(None).cast("string")
    return (
        spark.read.text(path)
        .withColumn("_pos", F.monotonically_increasing_id())
        .where(F.trim("value") != "")
        .select(
            (F.shiftleft(F.lit(batch_id).cast("long"), 48) + F.col("_pos")).alias("line_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(kind).alias("kind"),
            F.col("value").alias("key_text"),
            none.alias("date_text"),
            none.alias("count_text"),
        )
    )


def parse_requests(request_line: DataFrame, kinds=PULL_KINDS) -> DataFrame:
    """Typed pull requests, one per line, repeats kept.

    ``request_id`` is the line id, ``pnumber`` the key without trailing
    spaces, ``request_date`` the ISO date or NULL, and ``quota`` the count as
    an int (plasma lines only; serum requests carry no quota).  A plasma
    count that is present but not a whole number fails the job.
    ``key_text`` is kept for the miss report.
    """
    lines = request_line.where(F.col("kind").isin(list(kinds)))
    return lines.select(
        F.col("line_id").alias("request_id"),
        "batch_id",
        "kind",
        rtrim_spaces(F.col("key_text")).alias("pnumber"),
        "date_text",
        iso_date(F.col("date_text")).alias("request_date"),
        F.when(
            F.col("kind") == "plasma", whole_number_or_fail(F.col("count_text"), "request count")
        ).alias("quota"),
        "key_text",
    )


def validate_requests(request_line: DataFrame) -> DataFrame:
    """Lines a job cannot use as written, with the first failing check.

    Checks in order: ``blank_key`` (any kind), ``bad_date`` (serum and
    plasma), ``bad_count`` (plasma).  Passing lines are absent.
    """
    kind = F.col("kind")
    reason = (
        F.when(F.trim(F.coalesce(F.col("key_text"), F.lit(""))) == "", F.lit("blank_key"))
        .when(kind.isin(list(PULL_KINDS)) & iso_date(F.col("date_text")).isNull(), F.lit("bad_date"))
        .when(
            (kind == "plasma")
            & (F.col("count_text").isNull() | ~is_whole_number(F.col("count_text"))),
            F.lit("bad_count"),
        )
    )
    return (
        request_line.select("line_id", "batch_id", "kind", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def key_lists(request_line: DataFrame, kinds=KEY_LIST_KINDS) -> DataFrame:
    """Uploaded key lists as a joinable table of distinct keys per batch.

    ``key`` is the line text without trailing spaces; leading spaces and case
    are kept.  A key repeated within a batch gives one row.
    """
    return (
        request_line.where(F.col("kind").isin(list(kinds)))
        .select("batch_id", "kind", rtrim_spaces(F.col("key_text")).alias("key"))
        .distinct()
    )


def delete_lines(request_line: DataFrame) -> DataFrame:
    """Lines of delete files with the inventory id each names."""
    return request_line.where(F.col("kind") == "delete").select(
        "line_id", "batch_id", rtrim_spaces(F.col("key_text")).alias("inventory_id")
    )


def delete_keys(request_line: DataFrame) -> DataFrame:
    """Inventory ids named in delete files, all batches together, deduplicated."""
    return delete_lines(request_line).select("inventory_id").distinct()


def keys_from_values(spark: SparkSession, values, column: str) -> DataFrame:
    """Stage a list of keys given in code as a one-column table."""
    return spark.createDataFrame([(v,) for v in values], f"`{column}` string")
