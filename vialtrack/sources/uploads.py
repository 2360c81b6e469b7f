"""A folder of uploaded CSV files, read in one go.

Files lie in ``kind=<kind>/batch_id=<number>/``, one for each upload.  Every file
has a header of its own: columns are found by name, in any order, and columns
that a kind does not need are ignored.  All files are read without a header
first; each file's first record then tells where its columns are, so the number
of Spark jobs does not grow with the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vialtrack.sources.requests import CSV_COUNT_COLUMN, CSV_DATE_COLUMN, CSV_KEY_COLUMN

#: Column with the inventory ids of a delete file.
CSV_ID_COLUMN = "InventoryId"

#: For every kind of file, the columns that become key, date and count.
COLUMNS = {
    "serum": (CSV_KEY_COLUMN, CSV_DATE_COLUMN),
    "plasma": (CSV_KEY_COLUMN, CSV_DATE_COLUMN, CSV_COUNT_COLUMN),
    "cohort": (CSV_KEY_COLUMN,),
    "delete": (CSV_ID_COLUMN,),
}
_ROW_BITS = 33


@dataclass
class Uploads:
    """``files``: ``batch_id`` and ``kind`` of every file; ``lines``: their rows, shaped like ``request_line``."""

    files: DataFrame
    lines: DataFrame


def read_uploads(spark: SparkSession, path: str, max_columns: int = 100) -> Uploads:
    """All uploads below ``path``.

    Text arrives as it stands in the file, with quotes escaped by doubling:
    commas, line breaks and leading spaces inside quotes belong to the value.
    Lines of a file are numbered in its order, and files (of batches below 2^28)
    never share a ``line_id``.  Files of other kinds are left out.  A file that lacks
    a column its kind needs, or has more than ``max_columns``, fails the read; a
    file without any text has no header and counts as none.
    """
    names = [f"_c{i}" for i in range(max_columns + 1)]
    schema = StructType([StructField(n, StringType()) for n in names]
                        + [StructField("kind", StringType()), StructField("batch_id", LongType())])
    records = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("basePath", path)
        .csv(path)
        .where(F.col("kind").isin(*COLUMNS))
        .select("kind", "batch_id", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
                F.array(*names).alias("fields"))
    )
    header = F.transform("fields", lambda name: F.ltrim(name, F.lit("﻿")))
    files = records.groupBy("kind", "batch_id", "file").agg(F.min_by(F.struct(header.alias("header"), "at"), "at").alias("first"))
    files = files.select("kind", "batch_id", F.col("file").alias("of_file"), "first.header", F.col("first.at").alias("header_at"))
    wanted = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in COLUMNS.items() for x in pair))
    files = files.withColumn("wanted", wanted[F.col("kind")])

    lacking = F.array_except("wanted", "header")
    bad = files.where((F.size(lacking) > 0) | F.element_at("header", -1).isNotNull()).select("of_file", lacking.alias("lacking")).limit(5).collect()
    if bad:
        raise ValueError("; ".join(
            f"request file {r['of_file']} " + (f"lacks columns {r['lacking']}" if r["lacking"] else f"has more than {max_columns} columns")
            for r in bad
        ))

    places = files.select("of_file", "header_at", F.transform("wanted", lambda name: F.array_position("header", name)).alias("places"))
    rows = records.join(places, F.col("file") == F.col("of_file")).where(F.col("at") > F.col("header_at"))

    def value(i: int):
        # ``get`` is null where a kind has fewer columns.
        return F.get("fields", (F.get("places", F.lit(i)) - 1).cast("int"))

    kind = F.array_position(F.array(*map(F.lit, COLUMNS)), F.col("kind")) - 1
    lines = rows.select(
        (F.shiftleft(F.col("batch_id") * len(COLUMNS) + kind, _ROW_BITS) + (F.col("at") - F.col("header_at"))).alias("line_id"),
        "batch_id",
        "kind",
        F.coalesce(value(0), F.lit("")).alias("key_text"),
        value(1).alias("date_text"),
        value(2).alias("count_text"),
    )
    return Uploads(files.select("batch_id", "kind"), lines)
