"""Jobs on a hand-made inventory whose answers are worked out by hand."""

import tempfile

import pytest

from tests import fixture_tables
from vialtrack.plans import cascade_delete, cohort_pull, export, request_pull


@pytest.fixture(scope="module")
def folder(spark):
    return fixture_tables.write(spark, tempfile.mkdtemp(prefix="run-") + "/fixture")


def ids(df, column):
    return sorted(r[column] for r in df.collect())


def by_request(df, column):
    out = {}
    for r in df.collect():
        out.setdefault(r["request_id"], []).append(r[column])
    return {k: sorted(v) for k, v in out.items()}


def test_export_rows(spark, folder):
    df = export.specimen_export(spark, folder)
    got = {r["INVENTORY_ID"]: r for r in df.collect()}
    assert sorted(got) == sorted(f"S{i}" for i in (101, 104, 106, 107, 109, 111, 200, 301, 302, 303))
    assert [r["id"] for r in sorted(got.values(), key=lambda r: int(r["INVENTORY_ID"][1:]))] == list(range(1, 11))
    for s in ("S104", "S111", "S200"):
        assert got[s]["POS_LABEL"] is None
    for s in ("S104", "S200"):
        assert got[s]["TOP_CONTAINER"] is None
    assert got["S107"]["POS_LABEL"] == "ssAA01A6"
    assert got["S109"]["VNUMBER"] == 1 and got["S109"]["SINVENTORY_ID"] == "S100"
    assert got["S101"]["SPECIMEN_TYPE"] == "SerumG100 (long)"
    assert got["S101"]["COMMENT"] is None


def test_serum_pull(spark, folder):
    picks = by_request(request_pull.serum_pick_list(spark, folder), "specimen_id")
    assert picks == {1: [101, 102], 3: [101, 102, 111], 6: [101, 102]}
    counts = {r["request_id"]: r for r in request_pull.serum_type_counts(spark, folder).collect()}
    assert {k: v["specimen_count"] for k, v in counts.items()} == {1: 2, 3: 3, 6: 2}
    assert counts[3]["visit_number"] == 1 and counts[3]["date_drawn"] == "2020-01-10"
    missed = {r["request_id"]: r["message"] for r in request_pull.serum_unmatched_requests(spark, folder).collect()}
    assert sorted(missed) == [2, 4, 5]
    assert missed[5] == "no specimens found for patient: patient: P1, date: not-a-date"


def test_serum_labels(spark, folder):
    labels = {
        (r["request_id"], r["specimen_id"]): r["label"]
        for r in request_pull.serum_pick_list(spark, folder).collect()
    }
    assert labels[(3, 111)] == "01AA01"
    assert labels[(1, 102)] == "SSBH08A2"


def test_plasma_pull(spark, folder):
    picks = by_request(request_pull.plasma_pick_list(spark, folder), "specimen_id")
    assert picks == {11: [106], 16: [106, 107]}
    counts = {r["request_id"]: r["specimen_count"] for r in request_pull.plasma_type_counts(spark, folder).collect()}
    assert counts == {11: 2, 13: 2, 16: 2}
    assert ids(request_pull.plasma_unmatched_requests(spark, folder), "request_id") == [12, 14, 15]
    fill = {r["request_id"]: r for r in request_pull.plasma_quota_fill(spark, folder).collect()}
    assert (fill[16]["candidates"], fill[16]["picked"], fill[16]["shortfall"]) == (2, 2, 7)
    assert (fill[13]["candidates"], fill[13]["picked"], fill[13]["shortfall"]) == (2, 0, 0)
    assert (fill[12]["candidates"], fill[12]["picked"], fill[12]["shortfall"]) == (0, 0, 1)


def test_cohort_pull(spark, folder):
    rows = cohort_pull.cohort_pick_list(spark, folder).collect()
    assert [(r["pnumber"], r["specimen_id"], r["label"]) for r in rows] == [("P3", 301, "01AA01B1")]


def test_delete_sets(spark, folder):
    assert ids(cascade_delete.delete_removed_specimens(spark, folder), "id") == [101, 200]
    assert ids(cascade_delete.delete_removed_dispatch_links(spark, folder), "id") == [1, 2, 3]
    assert ids(cascade_delete.delete_removed_dispatches(spark, folder), "dispatch_id") == [1, 2]
    assert ids(cascade_delete.delete_removed_visits(spark, folder), "collection_event_id") == [20]
    assert ids(cascade_delete.delete_removed_event_attrs(spark, folder), "id") == [1, 2]
    assert ids(cascade_delete.delete_unknown_ids(spark, folder), "inventory_id") == ["NOPE"]
    dangling = cascade_delete.delete_dangling_references(spark, folder).collect()
    assert [(r["source_table"], r["row_id"], r["deleted_id"]) for r in dangling] == [
        ("specimen_position", 1010, 101)
    ]
    assert ids(cascade_delete.collection_event_after_delete(spark, folder), "id") == [10, 11, 30, 40]


def test_cascade_delete_audit_and_rerun(spark, folder):
    from vialtrack.plans.cascade_delete import latest_snapshot, run_cascade_delete, snapshot_inventory
    from vialtrack.sources.tables import load_inventory

    root = tempfile.mkdtemp(prefix="run-")
    inv = load_inventory(spark, folder)
    first = run_cascade_delete(inv, root)
    audit = {r["step"]: r["rows"] for r in first["audit"].collect()}
    assert audit == {
        "root_cleared": 2,
        "dispatch_links_deleted": 3,
        "specimens_deleted": 2,
        "dispatches_deleted": 2,
        "event_attrs_deleted": 2,
        "visits_deleted": 1,
        "ids_not_found": 1,
        "dangling_positions": 1,
        "dangling_roots": 0,
    }
    assert latest_snapshot(spark, root) == first["snapshot"]
    again = run_cascade_delete(snapshot_inventory(inv, first["snapshot"]), root)
    assert latest_snapshot(spark, root) == again["snapshot"]
    audit2 = {r["step"]: r["rows"] for r in again["audit"].collect()}
    assert audit2.pop("ids_not_found") == 3
    assert set(audit2.values()) == {0}


def test_staged_pull_equals_plain_pull(spark, folder):
    from vialtrack.sources.tables import load_inventory

    inv = load_inventory(spark, folder)
    for mode in ("serum", "plasma"):
        plain = request_pull.pull(inv, mode)
        staged = request_pull.pull(
            inv, mode, staging=tempfile.mkdtemp(prefix="run-") + "/s"
        )
        for attr in ("picks", "counts", "unmatched"):
            a = sorted(map(tuple, getattr(plain, attr).collect()), key=str)
            b = sorted(map(tuple, getattr(staged, attr).collect()), key=str)
            assert a == b, (mode, attr)


def test_quarantine_lists_unusable_lines(spark, folder):
    from vialtrack.plans.request_files import quarantine_requests
    from vialtrack.sources.tables import load_inventory

    out = tempfile.mkdtemp(prefix="run-") + "/quarantine"
    got = {(r["line_id"], r["reason"]) for r in quarantine_requests(load_inventory(spark, folder), out).collect()}
    assert got == {(5, "bad_date"), (15, "bad_date")}


def test_shared_picks_and_cohort_misses(spark, folder):
    from vialtrack.plans import request_pull as rp

    shared = sorted((r["specimen_id"], r["request_id"], r["requests"]) for r in rp.plasma_shared_picks(spark, folder).collect())
    assert shared == [(106, 11, 2), (106, 16, 2)]
    misses = {(r["pnumber"], r["reason"]) for r in cohort_pull.cohort_misses(spark, folder).collect()}
    assert misses == {("P2", "no_stored_specimen")}


def test_bad_count_fails_a_pull_on_any_line(spark, folder):
    import pytest

    from vialtrack.sources.tables import load_inventory

    inv = load_inventory(spark, folder)
    good, bad = (901, 9, "plasma", "P1", "2020-01-05", None), (902, 9, "plasma", "nobody", "n/a", "two")
    for lines in ([good, bad], [bad, good]):
        lines = spark.createDataFrame(lines, inv.request_line.schema)
        with pytest.raises(Exception, match="not a whole number"):
            request_pull.pull(inv.replace(request_line=lines), "plasma").picks.collect()


def test_jobs_see_all_earlier_deletes(spark, folder):
    from vialtrack.operators.details import export_rows
    from vialtrack.plans.cascade_delete import current_inventory, latest_snapshot, run_cascade_delete
    from vialtrack.plans.snapshot import write_snapshot
    from vialtrack.sources.requests import keys_from_values
    from vialtrack.sources.tables import load_inventory

    root = tempfile.mkdtemp(prefix="run-") + "/deletes"
    assert latest_snapshot(spark, root) is None
    specimens = {r["id"]: r["inventory_id"] for r in load_inventory(spark, folder).specimen.collect()}
    gone = [101, 106, 107]
    for rewrite, deleted in zip((True, False, False), gone):
        inv = current_inventory(spark, folder, root)
        run_cascade_delete(inv, root, keys_from_values(spark, [specimens[deleted]], "inventory_id"), rewrite)
    after = current_inventory(spark, folder, root)
    assert ids(after.specimen, "id") == sorted(set(specimens) - set(gone))
    assert ids(after.dispatch, "id") == [1, 2, 3, 4]
    assert not set(gone) & set(ids(export_rows(after), "_specimen_id"))
    copy = tempfile.mkdtemp(prefix="run-") + "/copy"
    write_snapshot(after, copy)
    assert ids(load_inventory(spark, copy).specimen, "id") == sorted(set(specimens) - set(gone))


def test_emptied_shipments_stay_deleted(spark, folder):
    from vialtrack.plans.cascade_delete import current_inventory, run_cascade_delete
    from vialtrack.plans.snapshot import write_snapshot
    from vialtrack.sources.requests import keys_from_values
    from vialtrack.sources.tables import load_inventory

    for modes in ((True, False), (False, True), (False, False)):
        root = tempfile.mkdtemp(prefix="run-") + "/deletes"
        left = []
        for key, rewrite in zip(("S200", "S101"), modes):
            run_cascade_delete(current_inventory(spark, folder, root), root, keys_from_values(spark, [key], "inventory_id"), rewrite)
            left.append(ids(current_inventory(spark, folder, root).dispatch, "id"))
        # Shipment 4 was empty before and shipment 3 still holds a specimen.
        assert left == [[3, 4], [3, 4]]
        run_cascade_delete(current_inventory(spark, folder, root), root, keys_from_values(spark, ["S102"], "inventory_id"), modes[0])
        after = current_inventory(spark, folder, root)
        assert ids(after.dispatch, "id") == [4]
        copy = tempfile.mkdtemp(prefix="run-") + "/copy"
        write_snapshot(after, copy)
        assert ids(load_inventory(spark, copy).dispatch, "id") == [4]
        picks = request_pull.pull(after, "serum").picks
        assert not {101, 102, 200} & set(ids(picks, "specimen_id"))


def test_key_files_are_read(spark):
    from vialtrack.sources.requests import delete_keys, read_key_file

    path = tempfile.mkdtemp(prefix="run-") + "/ids.txt"
    with open(path, "w") as fh:
        fh.write("A1 \n\nB2\nA1\n")
    lines = read_key_file(spark, path, "delete", 3)
    assert lines.count() == 3
    assert ids(delete_keys(lines), "inventory_id") == ["A1", "B2"]
