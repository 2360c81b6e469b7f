"""Requests that stay open: any order and any cut of the arrivals end as the batch pulls on the changed tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixture_tables
from tests.conftest import data_root
from vialtrack import schemas
from vialtrack.operators.changes import changed_inventory
from vialtrack.plans.request_pull import pull
from vialtrack.sources.tables import load_inventory
from vialtrack.streaming import open_requests
from vialtrack.streaming.open_requests import PICKS, STREAMS, OpenRequests


def rows(df):
    return sorted(map(tuple, df.select(*PICKS).collect()), key=str)


def batch_picks(inv):
    """What the two pulls pick once all changes are applied."""
    after = changed_inventory(inv)
    return sorted((r for kind in ("serum", "plasma") for r in rows(pull(after, kind).picks.withColumn("kind", F.lit(kind)))), key=str)


def changes(spark, inv):
    """Made-up changes: a pick is deleted, one moves to other storage, a visit's patient gets serum, a root is redated."""
    given = {r["id"]: r.asDict() for r in inv.specimen.collect()}

    def specimen(change_id, op, specimen_id, like=None, **values):
        return (change_id, op, *{**given[like or specimen_id], "id": specimen_id, **values}.values())

    def place(change_id, op, position_id, specimen_id, container):
        return (change_id, op, position_id, specimen_id, container, 1, 1, "Z1")

    specimens = [
        specimen(1, "delete", 101),
        specimen(2, "save", 900, like=111, inventory_id="S900", top_specimen_id=100),
        specimen(3, "delete", 106),
        specimen(4, "save", 106),
        specimen(5, "save", 110, created_at=fixture_tables.DEFAULT_TIME),
    ]
    places = [place(1, "save", 1020, 102, 4), place(2, "save", 9000, 900, 2), place(3, "delete", 1070, 1, 1)]
    return inv.replace(
        specimen_change=spark.createDataFrame(specimens, schemas.TABLES["specimen_change"]),
        specimen_position_change=spark.createDataFrame(places, schemas.TABLES["specimen_position_change"]),
    )


LINES, SPECIMENS, PLACES = STREAMS
#: What arrives together: tables with the earlier (0) or later (1) half of their rows.
ORDERS = {
    "requests first": [[(LINES, 0), (LINES, 1)], [(SPECIMENS, 1), (PLACES, 0)], [(SPECIMENS, 0), (PLACES, 1)]],
    "latest changes first": [[(SPECIMENS, 1), (PLACES, 1)], [(LINES, 1), (SPECIMENS, 0)], [(LINES, 0), (PLACES, 0)]],
}


@pytest.mark.parametrize("order", ORDERS)
def test_arrivals_in_parts_end_as_the_batch_pulls(spark, order):
    base = tempfile.mkdtemp(prefix="run-")
    inv = load_inventory(spark, fixture_tables.write(spark, f"{base}/fixture"))
    full = changes(spark, inv)
    arrivals = {table: f"{base}/{table}/*" for table in STREAMS}
    for table in STREAMS:
        full.table(table).limit(0).coalesce(1).write.parquet(f"{base}/{table}/none")
    for together in ORDERS[order]:
        for table, half in together:
            middle = 12 if table == LINES else 2
            part = full.table(table).where((F.col(full.table(table).columns[0]) > middle).cast("int") == half)
            part.coalesce(1).write.parquet(f"{base}/{table}/{half}")
        open_requests.start(inv, arrivals, f"{base}/open", f"{base}/checkpoint").awaitTermination()
    store = OpenRequests(spark, f"{base}/open")
    expected = batch_picks(full)
    assert expected and rows(store.picks()) == expected
    if order == "requests first":
        assert {r["specimen_id"] for r in store.reports().where("copies < 0").collect()} == {101, 102, 107, 111}
    found = {r[0] for r in expected}
    assert {r["request_id"] for r in store.waiting().collect()} == {1, 2, 3, 4, 6, 11, 12, 14, 16} - found

    # A stop between the log and the stream's own checkpoint replays the last batch.
    last = store.reports().agg(F.max("batch")).first()[0]
    store.apply(inv, None, last)
    assert rows(store.picks()) == expected


def test_a_batch_that_fails_is_done_again(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    inv = load_inventory(spark, fixture_tables.write(spark, f"{base}/fixture"))
    full = changes(spark, inv)
    for table in STREAMS:
        full.table(table).coalesce(1).write.parquet(f"{base}/{table}")
    args = (inv, {table: f"{base}/{table}" for table in STREAMS}, f"{base}/open", f"{base}/checkpoint")
    OpenRequests(spark, f"{base}/open").build(inv)
    with monkeypatch.context() as broken:
        broken.setattr(OpenRequests, "_commit", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivision"):
            open_requests.start(*args).awaitTermination()
    assert rows(OpenRequests(spark, f"{base}/open").picks()) == []
    open_requests.start(*args).awaitTermination()
    assert rows(OpenRequests(spark, f"{base}/open").picks()) == batch_picks(full)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_over_a_snapshot_equals_the_batch_pulls(spark, folder):
    path = os.path.join(data_root(), folder)
    assert rows(open_requests.waiting_requests_stream(spark, path)) == batch_picks(load_inventory(spark, path))
