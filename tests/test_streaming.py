"""The streaming serum pull: arriving files, a stop and a restart."""

import tempfile

from pyspark.sql import functions as F

from tests import fixture_tables
from vialtrack import schemas
from vialtrack.plans import request_pull
from vialtrack.streaming import serum_stream


def test_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="run-")
    source = fixture_tables.write(spark, f"{base}/fixture")
    lines = spark.read.parquet(f"{source}/request_line.parquet")
    arrivals = f"{base}/arrivals"
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"

    # First file: serum lines 1-3 (and the plasma lines, which are ignored).
    lines.where(F.col("line_id") <= 3).coalesce(1).write.parquet(f"{arrivals}/part-a")
    q = serum_stream.start(spark, source, arrivals + "/*", out, checkpoint)
    q.awaitTermination()
    first = serum_stream.read_output(spark, out, "picks").count()
    assert first == 5  # requests 1 (two picks) and 3 (three)

    # The stream stops; more lines arrive; a restarted stream resumes.
    lines.where(F.col("line_id") > 3).coalesce(1).write.parquet(f"{arrivals}/part-b")
    q = serum_stream.start(spark, source, arrivals + "/*", out, checkpoint)
    q.awaitTermination()
    # Restarting with nothing new changes nothing.
    q = serum_stream.start(spark, source, arrivals + "/*", out, checkpoint)
    q.awaitTermination()

    streamed = sorted(map(tuple, serum_stream.read_output(spark, out, "picks").collect()))
    batch = sorted(map(tuple, request_pull.serum_pick_list(spark, source).collect()))
    assert streamed == batch
    missed = sorted(r["request_id"] for r in serum_stream.read_output(spark, out, "unmatched").collect())
    assert missed == [2, 4, 5]
    assert serum_stream.read_output(spark, out, "type_counts").count() == 3
    assert schemas.REQUEST_LINE.fieldNames()[0] == "line_id"


def test_stream_equals_batch_where_tables_are_folders(spark):
    source = fixture_tables.write(spark, tempfile.mkdtemp(prefix="run-") + "/fixture")
    streamed = sorted(map(tuple, serum_stream.serum_pick_list_stream(spark, source).collect()))
    assert streamed and streamed == sorted(map(tuple, request_pull.serum_pick_list(spark, source).collect()))


def test_a_large_patient_bucket_spans_several_files(spark):
    import os
    from collections import Counter

    from tests.conftest import data_root

    # A shuffle splits where its input came from several tasks, as that of a large inventory does.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k) for k in settings}
    path = tempfile.mkdtemp(prefix="run-") + "/eligible"
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        serum_stream.write_eligible(spark, os.path.join(data_root(), "sf0.01"), path)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    rows = spark.read.parquet(path).groupBy(serum_stream.BUCKET, F.input_file_name().alias("file")).count().collect()
    sizes = Counter()
    for r in rows:
        sizes[r[serum_stream.BUCKET]] += r["count"]
    largest = max(sizes, key=sizes.get)
    assert sum(r[serum_stream.BUCKET] == largest for r in rows) > 1
