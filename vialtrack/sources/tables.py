"""Inventory snapshots: one Parquet dataset per source table.

``load_inventory`` binds a folder (``<root>/<table>.parquet``) or a mapping of
table paths to an :class:`Inventory`.  Tables are read on first use, with the
declared schema enforced: a missing column or a column of another type fails
the read instead of turning into NULLs.  A JDBC source can be read into the
same shape with :func:`read_jdbc_table`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vialtrack import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Check ``df`` against a declared schema and select its columns in order."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet table and enforce its declared schema."""
    return conform(spark.read.parquet(path), schemas.TABLES[table], table)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Read a source table over JDBC, split into ranges of a numeric column.

    ``table`` is the database's table name; ``name`` the source table whose
    declared schema applies (default: ``table`` in lower case).  Without
    ``partition_column`` the whole table is read by one task, which is only
    sensible for the small lookup tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    name = name or table.lower()
    return conform(reader.load(), schemas.TABLES[name], name)


class Inventory:
    """The source tables of one snapshot, read lazily and schema-checked.

    Attributes are named after the tables (``inv.specimen``,
    ``inv.collection_event`` ...).  ``replace`` gives a new inventory with
    some tables swapped, which is how a delete's new snapshot is combined
    with the unchanged tables.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str] | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._replaced = set(self._frames)

    def table(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            if name not in self.paths:
                raise KeyError(f"no source given for table {name}")
            self._frames[name] = read_table(self.spark, self.paths[name], name)
        return self._frames[name]

    def whole_table(self, name: str) -> DataFrame:
        """The table with columns beyond the declared ones, if its file has any."""
        declared = self.table(name)
        return declared if name not in self.paths or name in self._replaced else self.spark.read.parquet(self.paths[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "Inventory":
        merged = {**{k: self._frames[k] for k in self._replaced}, **frames}
        return Inventory(self.spark, self.paths, merged)

    def input_paths(self) -> list[str]:
        return list(self.paths.values())


def table_paths(root: str, names=None) -> dict[str, str]:
    """``<root>/<table>.parquet`` for each source table."""
    root = root.rstrip("/")
    return {name: f"{root}/{name}.parquet" for name in (names or schemas.TABLES)}


def load_inventory(spark: SparkSession, root: str | Mapping[str, str]) -> Inventory:
    """Bind a snapshot folder, or a mapping of table name to path."""
    paths = table_paths(root) if isinstance(root, str) else dict(root)
    return Inventory(spark, paths)
