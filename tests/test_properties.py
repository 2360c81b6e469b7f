"""Properties of the jobs on the small snapshot with nulls and repeats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixture_tables
from tests.conftest import data_root
from vialtrack.operators.cascade import DeletePlan
from vialtrack.plans import export, request_pull
from vialtrack.plans.cascade_delete import run_cascade_delete, snapshot_inventory
from vialtrack.sources.requests import keys_from_values
from vialtrack.sources.tables import load_inventory


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("mode", ["serum", "plasma"])
def test_matched_and_unmatched_partition_the_requests(spark, odd, mode):
    result = request_pull.pull(load_inventory(spark, odd), mode)
    matched = {r[0] for r in result.candidates.select("request_id").distinct().collect()}
    missed = [r[0] for r in result.unmatched.select("request_id").collect()]
    every = [r[0] for r in result.requests.select("request_id").collect()]
    assert len(missed) == len(set(missed))
    assert matched.isdisjoint(missed)
    assert matched | set(missed) == set(every)


def test_picks_follow_the_quota_rule(spark, odd):
    result = request_pull.pull(load_inventory(spark, odd), "plasma")
    cands = dict(result.candidates.groupBy("request_id").count().collect())
    picks = dict(result.picks.groupBy("request_id").count().collect())
    ranks = result.picks.groupBy("request_id").agg(F.max("pick_rank"), F.count(F.lit(1))).collect()
    assert all(r[1] == r[2] for r in ranks)
    for r in result.requests.collect():
        n = cands.get(r["request_id"], 0)
        want = n if r["quota"] is None else max(0, min(n, r["quota"]))
        assert picks.get(r["request_id"], 0) == want


def test_bad_count_fails_the_job(spark):
    # A made-up plasma line whose count is not a whole number.
    lines = spark.createDataFrame(
        [(1, 1, "plasma", "P1", "2020-01-01", "two")],
        "line_id long, batch_id long, kind string, key_text string, date_text string, count_text string",
    )
    from vialtrack.sources.requests import parse_requests

    with pytest.raises(Exception, match="not a whole number"):
        parse_requests(lines).collect()


def _tables(inv):
    return {
        name: sorted(map(tuple, inv.table(name).collect()), key=str)
        for name in ("specimen", "dispatch_specimen", "dispatch", "collection_event", "event_attr")
    }


@pytest.mark.parametrize("rewrite", [True, False])
def test_batch_delete_equals_one_by_one(spark, rewrite):
    base = tempfile.mkdtemp(prefix="run-")
    inv = load_inventory(spark, fixture_tables.write(spark, f"{base}/fixture"))
    keys = ["S200", "S101", "S102", "S301"]
    together = run_cascade_delete(inv, f"{base}/together", keys_from_values(spark, keys, "inventory_id"))
    step = inv
    for i, key in enumerate(keys):
        res = run_cascade_delete(
            step, f"{base}/step{i}", keys_from_values(spark, [key], "inventory_id"), rewrite=rewrite
        )
        step = snapshot_inventory(step, res["snapshot"])
    assert _tables(snapshot_inventory(inv, together["snapshot"])) == _tables(step)


def test_merge_on_read_snapshot_equals_rewritten_one(spark, odd):
    inv = load_inventory(spark, odd)
    base = tempfile.mkdtemp(prefix="run-")
    rewritten = run_cascade_delete(inv, f"{base}/a")
    merged = run_cascade_delete(inv, f"{base}/b", rewrite=False)
    assert sorted(map(tuple, rewritten["audit"].collect())) == sorted(map(tuple, merged["audit"].collect()))
    assert _tables(snapshot_inventory(inv, rewritten["snapshot"])) == _tables(
        snapshot_inventory(inv, merged["snapshot"])
    )


def test_delete_plan_is_idempotent_on_odd_rows(spark, odd):
    inv = load_inventory(spark, odd)
    plan = DeletePlan(inv)
    after = inv.replace(**plan.tables_after())
    audit = {r["step"]: r["rows"] for r in DeletePlan(after).audit().collect()}
    audit.pop("ids_not_found")
    assert set(audit.values()) == {0}


def test_export_does_not_depend_on_shuffle_partitions(spark, odd):
    inv = load_inventory(spark, odd)
    first = sorted(map(tuple, export.build_export(inv).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, export.build_export(inv).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_serum_lines_carry_no_quota(spark):
    # Made-up lines: a serum line with stray count text must not fail.
    from vialtrack.sources.requests import parse_requests

    lines = spark.createDataFrame(
        [(1, 1, "serum", "P1", "2020-01-01", "x"), (2, 1, "plasma", "P1", "2020-01-01", "3")],
        "line_id long, batch_id long, kind string, key_text string, date_text string, count_text string",
    )
    got = {r["request_id"]: r["quota"] for r in parse_requests(lines).collect()}
    assert got == {1: None, 2: 3}
