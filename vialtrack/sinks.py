"""Writers: catalog tables with an atomic switch, CSV reports, snapshots.

A refreshed table never loses its rows to a failed run: new rows are written
in full to a fresh version folder first, and only then is the table pointed
at it (``ALTER TABLE ... SET LOCATION``), a catalog-only change.  Older
version folders are left in place for readers still using them.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialtrack.schemas import ddl
from vialtrack.session import new_run_id, work_path


class OutputIsInput(ValueError):
    """The output location is also one of the job's inputs."""


def _qualified(path: str) -> str:
    """The path as its file system names it, so that two spellings of a place compare equal."""
    spark = SparkSession.active()
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return found.makeQualified(system.getUri(), system.getWorkingDirectory()).toString().rstrip("/")


def refuse_input_overlap(output: str, inputs: Iterable[str]) -> None:
    """Fail when ``output`` equals, contains or lies inside an input path."""
    out = _qualified(output)
    for src in inputs:
        s = _qualified(src)
        if out == s or s.startswith(out + "/") or out.startswith(s + "/"):
            raise OutputIsInput(f"output {output} overlaps input {src}")


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to a declared schema, by name."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def checked_name(name: str) -> str:
    """Identifiers cannot be bound as parameters, so only plain names pass."""
    if not _TABLE_NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _write_version(df: DataFrame, schema: StructType, root: str) -> str:
    version = f"{root.rstrip('/')}/v_{int(time.time())}_{new_run_id()[:8]}"
    conform_to(df, schema).write.mode("errorifexists").option("compression", "zstd").parquet(version)
    return version


def refresh_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    schema: StructType,
    root: str,
    inputs: Sequence[str] = (),
    recreate: bool = False,
) -> dict:
    """Replace all rows of table ``name`` with ``df``.

    The table is created with ``schema`` if absent.  With ``recreate`` an
    existing table is dropped and created anew (its definition reset) — but
    only after the new rows are fully written, so the old rows stay readable
    until then.  Returns the version folder and elapsed seconds.
    """
    name = checked_name(name)
    refuse_input_overlap(root, inputs)
    started = time.monotonic()
    version = _write_version(df, schema, root)
    if recreate:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not _table_exists(spark, name):
        spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING parquet LOCATION {_sql_text(version)}")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_text(version)}")
    spark.catalog.refreshTable(name)
    return {"table": name, "location": version, "elapsed_seconds": time.monotonic() - started}


def write_report_csv(df: DataFrame, path: str, order: Sequence[str], by: str | None = None) -> None:
    """Write a report with a header, rows sorted by ``order``.

    With ``by`` each value of that column has a report of its own, in the
    folder ``path/<by>=<value>``.

    Quotes are escaped by doubling and no whitespace is trimmed.  The sort is
    a distributed range sort; part files are in order.
    """
    writer = df.orderBy(*([by] if by else []), *order).write.mode("errorifexists")
    (
        (writer.partitionBy(by) if by else writer)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run.

    Only call it with a path the caller made itself and no longer reads;
    never with a path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared work folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, "staged", f"{name}-{new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_log(spark: SparkSession, path: str, row: dict, schema: str) -> None:
    """Append one record to a small Parquet log (one file per record)."""
    spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode("append").parquet(path)
