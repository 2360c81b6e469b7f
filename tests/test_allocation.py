"""Plasma allocation against serving the requests one by one in plain Python."""

import os
import random
from collections import defaultdict

import pytest

from tests.conftest import data_root
from vialtrack.operators.allocation import allocate
from vialtrack.plans import request_pull
from vialtrack.plans.request_files import request_file_parse


def served(requests, candidates):
    """Expected (request, specimen, rank) rows; ``requests`` maps ids to quotas."""
    options = defaultdict(set)
    for request, specimen in candidates:
        options[request].add(specimen)
    taken, rows = set(), set()
    for request, quota in sorted(requests.items()):
        free = sorted(options[request] - taken)
        free = free if quota is None else free[: max(quota, 0)]
        taken.update(free)
        rows.update((request, specimen, rank) for rank, specimen in enumerate(free, 1))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_allocation_equals_serving_in_order(spark, folder):
    path = os.path.join(data_root(), folder)
    requests = {r.request_id: r.quota for r in request_file_parse(spark, path).where("kind = 'plasma'").collect()}
    candidates = [(r.request_id, r.specimen_id) for r in request_pull.plasma_candidates(spark, path).collect()]
    got = [(r.request_id, r.specimen_id, r.pick_rank) for r in request_pull.plasma_allocation(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == served(requests, candidates)


def test_later_requests_get_what_is_left(spark):
    """Made-up requests: no quota, none wanted, a negative one, a repeated line and a date far off."""
    quotas = {1: 2, 2: 2, 3: 0, 4: -1, 5: None, 6: 3, 7: 1}
    dates = {r: "2020-01-01" for r in quotas} | {7: "2020-03-01"}
    requests = spark.createDataFrame([(r, "P", dates[r], q) for r, q in quotas.items()], "request_id long, pnumber string, request_date string, quota int")
    requests = requests.withColumn("request_date", requests["request_date"].cast("date"))
    pairs = [(r, s) for r in range(1, 7) for s in (10, 11, 12, 13, 14, 10)] + [(7, 20), (7, 21)]
    candidates = spark.createDataFrame([(r, s, "P", f"S{s}", quotas[r]) for r, s in pairs], "request_id long, specimen_id long, pnumber string, inventory_id string, quota int")
    got = {(r.request_id, r.specimen_id, r.pick_rank) for r in allocate(requests, candidates).collect()}
    assert got == served(quotas, pairs)


def test_many_requests_of_one_patient_are_served_without_a_task_of_their_own(spark):
    """Made-up requests of one patient on neighbouring days, which compete for the same specimens."""
    rnd = random.Random(3)
    drawn = {s: rnd.randint(1, 28) for s in range(100, 180)}
    days = {r: rnd.randint(1, 28) for r in range(40)}
    quotas = {r: None if r == 36 else rnd.choice([0, 1, 1, 2, 3, 5]) for r in days}
    pairs = [(r, s) for r, day in days.items() for s, d in drawn.items() if abs(d - day) <= 5]
    requests = spark.createDataFrame([(r, "P", f"2020-01-{days[r]:02}", q) for r, q in quotas.items()], "request_id long, pnumber string, request_date string, quota int")
    requests = requests.withColumn("request_date", requests["request_date"].cast("date"))
    candidates = spark.createDataFrame([(r, s, "P", f"S{s}", quotas[r]) for r, s in pairs], "request_id long, specimen_id long, pnumber string, inventory_id string, quota int")
    result = allocate(requests, candidates)
    assert "InPandas" not in result._jdf.queryExecution().executedPlan().toString()
    got = [(r.request_id, r.specimen_id, r.pick_rank) for r in result.collect()]
    assert len(got) == len(set(got)) and set(got) == served(quotas, pairs)
