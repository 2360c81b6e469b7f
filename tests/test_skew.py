"""A visit holding a large share of all specimens: the plans split or
pre-aggregate it instead of sending it to one task."""

import contextlib
import io
import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from vialtrack.plans import cohort_pull, inventory, inventory_sql


def executed_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture
def small_skew_thresholds(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_visit_join_is_split(spark, small_skew_thresholds):
    folder = os.path.join(data_root(), "sf0.01")
    df = inventory.specimen_subject_via_own_visit(spark, folder)
    assert_same(df, inventory_sql.SUBJECT_VIA_OWN_VISIT_SQL, folder, duck(folder))
    plan = executed_plan(df)
    assert "isFinalPlan=true" in plan
    assert "skew=true" in plan


@pytest.mark.parametrize(
    "query", [inventory.first_specimen_per_visit, inventory.visit_sizes, cohort_pull.cohort_pick_list]
)
def test_per_visit_choices_are_partial_aggregates(spark, query):
    text = executed_plan(query(spark, os.path.join(data_root(), "sf0.001")))
    assert "Window" not in text
    assert "partial_" in text
