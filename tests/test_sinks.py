"""Sinks and sources: table refresh, CSV round trips, schema checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixture_tables
from tests.conftest import data_root
from vialtrack import schemas
from vialtrack.plans import export, request_pull
from vialtrack.sinks import OutputIsInput, refresh_table, write_report_csv
from vialtrack.sources.requests import parse_requests, read_request_csv
from vialtrack.sources.tables import SchemaMismatch, load_inventory, read_table


@pytest.fixture(scope="module")
def fixture_folder(spark):
    return fixture_tables.write(spark, tempfile.mkdtemp(prefix="run-") + "/fixture")


def test_refresh_keeps_definition_and_rerun_gives_same_rows(spark, fixture_folder):
    root = tempfile.mkdtemp(prefix="run-")
    inv = load_inventory(spark, fixture_folder)
    first = export.refresh_export(inv, table="export_refresh_test", root=root)
    rows1 = sorted(map(tuple, spark.table("export_refresh_test").collect()), key=str)
    second = export.refresh_export(inv, table="export_refresh_test", root=root)
    rows2 = sorted(map(tuple, spark.table("export_refresh_test").collect()), key=str)
    assert rows1 == rows2 and len(rows1) == 10
    assert first["location"] != second["location"]
    assert spark.table("export_refresh_test").schema == schemas.EXPORT
    assert second["elapsed_seconds"] >= 0


def test_recreate_resets_a_changed_definition(spark, fixture_folder):
    root = tempfile.mkdtemp(prefix="run-")
    spark.sql(f"CREATE TABLE export_recreate_test (id bigint, old string) USING parquet LOCATION '{root}/old'")
    inv = load_inventory(spark, fixture_folder)
    export.refresh_export(inv, table="export_recreate_test", root=root, recreate=True)
    assert spark.table("export_recreate_test").schema == schemas.EXPORT
    assert spark.table("export_recreate_test").count() == 10


def test_refuses_an_output_that_is_an_input(spark, fixture_folder):
    inv = load_inventory(spark, fixture_folder)
    df = spark.range(1)
    with pytest.raises(OutputIsInput):
        refresh_table(spark, df, "never_made", schemas.EXPORT, fixture_folder, inputs=inv.input_paths())
    with pytest.raises(OutputIsInput):
        refresh_table(
            spark, df, "never_made", schemas.EXPORT, f"{fixture_folder}/specimen.parquet", inputs=inv.input_paths()
        )


def test_refuses_an_input_by_another_spelling(spark, fixture_folder):
    inv = load_inventory(spark, fixture_folder)
    for spelling in (f"file://{fixture_folder}", f"file:{fixture_folder}/", f"{fixture_folder}/../{os.path.basename(fixture_folder)}"):
        with pytest.raises(OutputIsInput):
            refresh_table(spark, spark.range(1), "never_made", schemas.EXPORT, spelling, inputs=inv.input_paths())


def test_report_csv_round_trip_keeps_quotes_and_spaces(spark):
    # Made-up report rows with quotes and surrounding spaces.
    df = spark.createDataFrame(
        [(2, 'box "A" ', " lead"), (1, "plain", "x,y")], "request_id long, label string, note string"
    )
    path = tempfile.mkdtemp(prefix="run-") + "/report"
    write_report_csv(df, path, ["request_id"])
    back = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("request_id long, label string, note string")
        .csv(path)
    )
    assert [tuple(r) for r in back.collect()] == [(1, "plain", "x,y"), (2, 'box "A" ', " lead")]


def test_request_csv_by_header_name(spark, fixture_folder):
    # A made-up upload: columns in another order plus one the pull ignores.
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/req.csv", "w") as fh:
        fh.write("Count,Extra,lbCollectionDate,StudyNum\n1,zz,2020-01-05,P1\n9,zz,2020-01-05,P1 \n0,zz,bad,P1\n")
    lines = read_request_csv(spark, f"{folder}/req.csv", "plasma", batch_id=7)
    reqs = parse_requests(lines, ("plasma",)).orderBy("request_id").collect()
    assert [(r["pnumber"], r["quota"], r["request_date"] is None) for r in reqs] == [
        ("P1", 1, False), ("P1", 9, False), ("P1", 0, True)
    ]
    result = request_pull.pull(load_inventory(spark, fixture_folder), "plasma", parse_requests(lines, ("plasma",)))
    assert result.picks.count() == 3
    out = tempfile.mkdtemp(prefix="run-") + "/reports"
    paths = request_pull.write_pull_reports(result, out)
    assert spark.read.option("header", True).csv(paths["unmatched"]).count() == 1
    # A file that someone else keeps in the staging folder stays there.
    os.makedirs(out + "2/_staging")
    with open(out + "2/_staging/note.txt", "w") as fh:
        fh.write("keep")
    inv = load_inventory(spark, fixture_folder)
    reports = request_pull.run_csv_pull(inv, f"{folder}/req.csv", "plasma", out + "2", batch_id=7)
    assert spark.read.option("header", True).csv(reports["picks"]).count() == 3
    assert os.listdir(out + "2/_staging") == ["note.txt"]


def test_request_csv_with_bad_count_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/req.csv", "w") as fh:
        fh.write("StudyNum,lbCollectionDate,Count\nP1,2020-01-05,1.5\n")
    lines = read_request_csv(spark, f"{folder}/req.csv", "plasma", batch_id=1)
    with pytest.raises(Exception, match="not a whole number"):
        parse_requests(lines).collect()


def test_schema_mismatch_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1, "x")], "id string, name_short string").write.parquet(f"{folder}/center")
    with pytest.raises(SchemaMismatch, match="column id is string"):
        read_table(spark, f"{folder}/center", "center")
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{folder}/center2")
    with pytest.raises(SchemaMismatch, match="missing column name_short"):
        read_table(spark, f"{folder}/center2", "center")


def test_snapshot_scan_writes_an_unchanged_copy(spark):
    from vialtrack.plans.snapshot import write_snapshot

    source = os.path.join(data_root(), "sf0.001")
    target = tempfile.mkdtemp(prefix="run-") + "/snap"
    written = write_snapshot(load_inventory(spark, source), target)
    for name, path in written.items():
        a = spark.read.parquet(f"{source}/{name}.parquet")
        b = spark.read.parquet(path)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = spark.read.parquet(written["request_line"]).where(F.col("kind") == "delete").count()
    assert counts > 0


def test_table_names_are_checked(spark):
    with pytest.raises(ValueError, match="plain table name"):
        refresh_table(spark, spark.range(1), "x; DROP TABLE y", schemas.EXPORT, tempfile.mkdtemp(prefix="run-"))


def test_bucketed_snapshot_gives_same_export_without_root_shuffle(spark):
    import contextlib
    import io

    from vialtrack.operators.details import export_rows
    from vialtrack.plans.snapshot import load_catalog_inventory, write_bucketed_snapshot

    source = os.path.join(data_root(), "sf0.001")
    target = tempfile.mkdtemp(prefix="run-") + "/bucketed"
    write_bucketed_snapshot(spark, source, target, "bucketed_inventory", 8)
    plain = export_rows(load_inventory(spark, source))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = export_rows(load_catalog_inventory(spark, "bucketed_inventory"))
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            bucketed.explain()
        assert "hashpartitioning(root_id" not in out.getvalue()
        assert sorted(map(tuple, bucketed.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_request_csv_keeps_file_order_across_splits(spark):
    # A made-up upload long enough to be read in several splits.
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/req.csv", "w") as fh:
        fh.write("StudyNum,lbCollectionDate\n")
        for i in range(3000):
            fh.write(f"P{i:05d},2020-01-{(i % 28) + 1:02d}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_request_csv(spark, f"{folder}/req.csv", "serum", batch_id=3)
        assert lines.rdd.getNumPartitions() > 1
        keys = [r["key_text"] for r in lines.orderBy("line_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert keys == [f"P{i:05d}" for i in range(3000)]
