"""The export kept up to date in parts, and past states of specimens."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixture_tables
from vialtrack import schemas
from vialtrack.operators.changes import changed_inventory
from vialtrack.operators.details import export_rows
from vialtrack.operators.history import as_of, extended, history
from vialtrack.plans import stored_export
from vialtrack.plans.stored_export import COLUMNS, StoredExport
from vialtrack.sources.tables import load_inventory


def rows(df):
    return sorted(map(tuple, df.select(*COLUMNS.names).collect()), key=str)


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/rows") for f in names}


def batches(spark, inv):
    """Three made-up batches of changes to the fixture's specimens and positions."""
    given = {r["id"]: r.asDict() for r in inv.specimen.collect()}

    def specimen(change_id, op, specimen_id, **values):
        return (change_id, op, *{**given.get(specimen_id, given[104]), "id": specimen_id, **values}.values())

    def place(change_id, op, position_id, specimen_id, container):
        return (change_id, op, position_id, specimen_id, container, 1, 1, "Z1")

    parts = [
        ([specimen(1, "save", 300, created_at=fixture_tables.DEFAULT_TIME)], []),  # a root, so its aliquots change
        ([specimen(2, "delete", 101), specimen(3, "save", 900, inventory_id="S900"), specimen(4, "save", 900, inventory_id="S901")],
         [place(1, "delete", 1020, 1, 1), place(2, "save", 1060, 106, 3), place(3, "save", 9000, 900, 2)]),
        ([specimen(5, "save", 101, inventory_id="back"), specimen(6, "delete", 900)], []),
    ]
    return [
        inv.replace(specimen_change=spark.createDataFrame(s, schemas.TABLES["specimen_change"]),
                    specimen_position_change=spark.createDataFrame(p, schemas.TABLES["specimen_position_change"]))
        for s, p in parts
    ]


def test_refreshes_equal_a_new_export_and_leave_other_files(spark, monkeypatch):
    inv = load_inventory(spark, fixture_tables.write(spark, tempfile.mkdtemp(prefix="run-")))
    root = tempfile.mkdtemp(prefix="run-") + "/export"
    store = StoredExport(spark, root)
    with pytest.raises(ValueError, match="no export yet"):
        store.refresh(inv)
    store.build(inv, width=100)
    assert rows(store.rows()) == rows(export_rows(inv))
    after = inv
    for k, batch in enumerate(batches(spark, inv)):
        before, old = files(root), rows(store.rows())
        with monkeypatch.context() as broken:
            broken.setattr(stored_export, "append_log", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                store.refresh(batch)
        assert rows(store.rows()) == old
        store.refresh(batch)
        changes = {t: batch.table(t) for t in stored_export.CHANGES}
        after = changed_inventory(after.replace(**changes))
        assert rows(store.rows()) == rows(export_rows(after))
        now = files(root)
        assert {f: now[f] for f in before} == before
        if k == 0:
            # Specimens 300 to 303 changed: no other range is written.
            assert {f.split("id_range=")[1][0] for f in set(now) - set(before) if "id_range=" in f} == {"3"}
    store.refresh(batch)
    assert rows(store.rows()) == rows(export_rows(after))


def test_history_gives_the_table_after_any_change(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, v string")
    changes = [(1, "save", 1, "a"), (2, "delete", 2, None), (3, "save", 4, "d"), (4, "delete", 9, None), (6, "save", 2, "again"),
               (7, "delete", 1, None), (8, "delete", 1, None), (9, "save", 4, "e"), (12, "save", 1, "back")]
    log = spark.createDataFrame(changes, "change_id long, op string, id long, v string")
    states = history(table, log)
    in_parts = extended(extended(history(table, log.where("change_id < 3")), log.where("change_id between 3 and 7")), log.where("change_id > 7"))
    assert sorted(map(tuple, states.collect()), key=str) == sorted(map(tuple, in_parts.collect()), key=str)
    now = {r["id"]: r["v"] for r in table.collect()}
    for change_id in range(14):
        for _, op, row, value in [c for c in changes if c[0] == change_id]:
            now.pop(row, None)
            if op == "save":
                now[row] = value
        assert {r["id"]: r["v"] for r in as_of(states, change_id).collect()} == now
    assert states.where("id = 4").agg(F.max("revision")).first()[0] == 2
