"""Intermediate tables and running totals over tables of any size."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vialtrack.session import new_run_id, work_path


def ship_package(spark: SparkSession) -> None:
    """Give every Python worker this library, once per application.

    Workers import the functions they run, and need not have it installed.
    """
    context = spark.sparkContext
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    name = os.path.basename(package)
    if not any(f.endswith(f"/{name}.zip") for f in context.listFiles):
        archive = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share and read it back.

    Later steps then start from files instead of repeating the work above
    them, also after an executor is lost.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` (whole numbers) over all rows before this one in ``order``.

    Rows are range-partitioned, so no order or key brings them into one task:
    each partition sums its own rows, and one number per partition carries
    the sums across.  ``order`` should name every row uniquely; tied rows
    stand in an unspecified order.
    """
    schema = StructType([*df.schema.fields, StructField("_part", LongType()), StructField("_before", LongType())])
    columns = df.columns
    ship_package(df.sparkSession)

    def sums(batches):
        before = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            amounts = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(amounts)
            before = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns] + [batch.column("_part"), pa.array(ends - amounts)],
                names=[*columns, "_part", "_before"],
            )

    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id().cast("long"))
    )
    local = staged(ordered.mapInArrow(sums, schema), "running-total")
    # One row per partition, so a window over all of them stays small.
    window = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(window), F.lit(0)).alias("_offset"))
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_offset"))
        .drop("_part", "_before", "_offset")
    )
