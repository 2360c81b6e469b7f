"""Physical plans: no Python per row, no pair explosions, pushed filters."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle_cases import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

LAZY = [
    name
    for name in CASES
    if name not in {"specimen_export", "specimen_export_recreate", "cascade_delete", "export_after_delete",
                    "source_snapshot_scan", "serum_pick_list_stream"}
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_forbidden_operators(spark, name):
    fn, _ = CASES[name]
    text = plan_text(fn(spark, os.path.join(data_root(), "sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan uses {op}"


def test_status_filter_reaches_the_scan(spark):
    from vialtrack.operators.details import export_rows
    from vialtrack.sources.tables import load_inventory

    text = plan_text(export_rows(load_inventory(spark, os.path.join(data_root(), "sf0.001"))))
    assert "PushedFilters: [IsNotNull(activity_status_id), EqualTo(activity_status_id,1)" in text


def test_stock_subtotals_do_not_expand_patients_into_one_aggregate(spark):
    from vialtrack.plans.export import stock_report

    assert "Expand" not in plan_text(stock_report(spark, os.path.join(data_root(), "sf0.001")))


def test_known_keys_are_taken_apart_by_compiled_expressions(spark):
    from vialtrack.operators.request_keys import _entries

    keys = spark.createDataFrame([("AB",), ("\u00e9AA",)], "known string").selectExpr("known", "known as known_text")
    assert "lambda" not in plan_text(_entries(keys))
    texts = ["AB", "A", "B", "", "\u00e9AA", "AA", "\u00e9A", "\u00e9"]
    wanted = {r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("xxhash64(t)").collect()}
    assert {r["known_entry"] for r in _entries(keys).collect()} == wanted


@pytest.mark.parametrize("width", [1, 1000, 1 << 20])
def test_positions_by_range_equal_the_join(spark, width):
    from vialtrack.operators.storage import with_positions, with_positions_by_range

    specimens = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (-3, "d"), (None, "e"), (5000, None)], "id long, name string")
    placed = spark.createDataFrame([(1, "x"), (1, None), (-3, "y"), (9, "z"), (None, "w"), (5000, "v"), (5000, "v")], "specimen_id long, place string")
    got = with_positions_by_range(specimens, placed, width)
    assert plan_text(got).count("REPARTITION_BY_COL") == 1 and "Join" not in plan_text(got)
    assert sorted(map(tuple, got.drop("_range").collect()), key=str) == sorted(map(tuple, with_positions(specimens, placed).collect()), key=str)


def test_roots_find_their_visits_before_specimens_join_them(spark):
    from vialtrack.operators.details import export_rows
    from vialtrack.operators.lineage import subjects, with_root, with_root_and_subject
    from vialtrack.sources.tables import load_inventory

    text = plan_text(export_rows(load_inventory(spark, os.path.join(data_root(), "sf0.001")), width=1000))
    by_visit = [step for step in text.split("\n\n") if "hashpartitioning(root_collection_event_id" in step]
    assert by_visit and not any("quantity" in step for step in by_visit)

    # Ids come twice or not at all, and specimen 3 names a root that does not exist.
    rows = [(1, "a", 1, 7), (1, "b", 1, 8), (2, "c", 1, None), (3, "d", 99, 7), (4, "e", None, 7), (None, "f", 2, 7), (5, "g", 6, 8), (6, "h", 6, 7)]
    specimen = spark.createDataFrame(rows, "id long, inventory_id string, top_specimen_id long, collection_event_id long").selectExpr("*", "timestamp_ntz'2020-01-01' as created_at")
    visits = spark.createDataFrame([(7, 1, 1), (7, 1, 2), (8, 1, 3)], "id long, patient_id long, visit_number int")
    subject = subjects(visits, spark.createDataFrame([(1, "P", 1)], "id long, pnumber string, study_id long"), spark.createDataFrame([(1, "S")], "id long, name_short string"))
    wanted = with_root(specimen, specimen, "inner").join(subject, F.col("root_collection_event_id") == F.col("visit_id"))
    got = with_root_and_subject(specimen, specimen, subject).select(*wanted.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str) != []


def test_a_delete_does_not_shuffle_the_specimens(spark, tmp_path, monkeypatch):
    from tests import fixture_tables
    from vialtrack.operators import cascade
    from vialtrack.sources.tables import load_inventory

    inv = load_inventory(spark, fixture_tables.write(spark, str(tmp_path / "tables")))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = cascade.DeletePlan(inv).staged(str(tmp_path / "few")).specimen_after()
        assert "BroadcastHashJoin" in plan_text(few) and "hashpartitioning" not in plan_text(few)
        monkeypatch.setattr(cascade, "BROADCAST_KEYS", 0)
        many = cascade.DeletePlan(inv).staged(str(tmp_path / "many")).specimen_after()
        assert "BroadcastHashJoin" not in plan_text(many)
        assert sorted(map(tuple, few.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_a_pool_visit_is_not_sorted(spark):
    from vialtrack.plans.cohort_pull import cohort_misses
    from vialtrack.plans.request_pull import request_date_band_matches

    for query in (request_date_band_matches, cohort_misses):
        assert "ShuffledHashJoin" in plan_text(query(spark, os.path.join(data_root(), "sf0.001")))
