"""Reading source tables over JDBC, from an embedded in-process database."""

import os
import tempfile

from tests.conftest import data_root
from vialtrack.sources.tables import read_jdbc_table, read_table


def test_jdbc_read_matches_parquet(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    url = f"jdbc:derby:{folder}/inventory;create=true"
    source = os.path.join(data_root(), "sf0.001")
    for name in ("specimen", "center"):
        read_table(spark, f"{source}/{name}.parquet", name).write.jdbc(url, name.upper())
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "preferTimestampNTZ": "true"}
    specimen = read_jdbc_table(
        spark, url, "SPECIMEN", props, partition_column="id", lower_bound=0, upper_bound=10_000, num_partitions=4
    )
    assert specimen.rdd.getNumPartitions() == 4
    expected = read_table(spark, f"{source}/specimen.parquet", "specimen")
    assert [(f.name, f.dataType) for f in specimen.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert specimen.exceptAll(expected).count() == 0 and expected.exceptAll(specimen).count() == 0
    center = read_jdbc_table(spark, url, "CENTER", props)
    assert center.count() == spark.read.parquet(f"{source}/center.parquet").count()
