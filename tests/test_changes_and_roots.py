"""Row comparison, root repair and the delete log on small made-up tables."""

from vialtrack import schemas
from vialtrack.operators.cascade import DeletePlan
from vialtrack.operators.changes import row_changes
from vialtrack.operators.root_repair import repaired, wrong_roots
from vialtrack.sources.requests import delete_lines
from vialtrack.sources.tables import Inventory


def specimens(spark, rows):
    """Specimens from (id, stored root, parent, visit)."""
    data = [(i, f"S{i}", top, visit, None, parent, None, 1, 1, 1, 1, None, None, 1) for i, top, parent, visit in rows]
    return spark.createDataFrame(data, schemas.SPECIMEN)


def test_row_changes_counts_repeats_and_nulls(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 1), ("d", 1)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", None), ("c", 1), ("c", 2), ("e", 3), ("e", 3)], "k string, v int")
    got = sorted(tuple(r) for r in row_changes(before, after, "k").collect())
    assert got == [("added", "e", 3), ("added", "e", 3), ("changed", "a", 1), ("changed", "c", 1), ("changed", "c", 2), ("removed", "d", 1)]


def test_roots_over_long_paths_circles_and_missing_parents(spark):
    chain = [(i, 1, i - 1 if i > 1 else None, 1) for i in range(1, 40)]
    odd = [(50, 1, 51, 1), (51, None, 50, 1), (52, 52, 52, 1), (53, 1, 50, 1), (60, 1, 999, 1), (61, 777, 60, 1), (70, None, None, 1), (71, 1, 70, 1)]
    table = specimens(spark, chain + odd)
    wrong = wrong_roots(table)
    assert {tuple(r) for r in wrong.collect()} == {(51, None, None, None), (61, 777, None, None), (70, None, 70, 0), (71, 1, 70, 1)}
    again = wrong_roots(repaired(table, wrong)).collect()
    assert {r.specimen_id for r in again} == {51, 61}


def test_delete_log_equals_deleting_line_by_line(spark):
    rows = {1: 10, 2: 10, 3: 11, 4: None, 5: 12}
    links = [(1, 7, 1, 1), (2, 7, 2, 1), (3, 7, 2, 1), (4, 8, 3, 1), (5, 8, 5, 1), (6, 9, 99, 1), (7, 9, 1, 1)]
    attrs = [(1, 10, 1, "a"), (2, 10, 1, None), (3, 12, 1, "b")]
    keys = ["S2", "S3", "S2 ", "NOPE", "S1", "S4"]
    inv = Inventory(spark, frames={
        "specimen": specimens(spark, [(i, i, None, visit) for i, visit in rows.items()]),
        "dispatch_specimen": spark.createDataFrame(links, schemas.DISPATCH_SPECIMEN),
        "collection_event": spark.createDataFrame([(10, 1, 1, 1), (11, 1, 2, 1), (12, 1, 3, 1)], schemas.COLLECTION_EVENT),
        "event_attr": spark.createDataFrame(attrs, schemas.EVENT_ATTR),
        "request_line": spark.createDataFrame([(n, 1, "delete", k, None, None) for n, k in enumerate(keys)], schemas.REQUEST_LINE),
    })
    expected = []
    for line, key in enumerate(keys):
        gone = {i for i in rows if f"S{i}" == key.rstrip(" ")}
        visits = {rows.pop(i) for i in gone} - {None} - set(rows.values())
        lost = [x for x in links if x[2] in gone]
        links = [x for x in links if x[2] not in gone]
        shipments = {x[1] for x in lost} - {x[1] for x in links}
        expected.append((line, 1, key.rstrip(" "), len(gone), len(lost), len(shipments), len(visits), sum(a[1] in visits for a in attrs)))
    assert sorted(tuple(r) for r in DeletePlan(inv).log(delete_lines(inv.request_line)).collect()) == expected
