"""Uploaded CSV files, and keys that are unknown or mistyped."""

import csv
import os
import random
import tempfile

import pytest

from tests import fixture_tables
from vialtrack import schemas
from vialtrack.operators.cohort import cohort_keys, cohort_pick_list
from vialtrack.operators.request_keys import key_suggestions
from vialtrack.plans.cascade_delete import run_cascade_delete, snapshot_inventory
from vialtrack.plans.request_files import upload_receipts
from vialtrack.sources.tables import load_inventory
from vialtrack.sources.uploads import read_uploads

#: Made-up values with everything that CSV has to quote.
ODD = ["P1", " P1", "P,2", 'P"3"', "back\\slash\\", "two\nlines", "\r\nedge", "", "  ", 'end"', "é🙂", "P1"]


def write_csv(root, kind, batch, rows):
    folder = f"{root}/kind={kind}/batch_id={batch}"
    os.makedirs(folder)
    with open(f"{folder}/upload.csv", "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, lineterminator="\n", quoting=csv.QUOTE_ALL if batch % 2 else csv.QUOTE_MINIMAL).writerows(rows)


def test_files_with_different_headers_are_read_at_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write_csv(root, "serum", 1, [["StudyNum", "lbCollectionDate"], *([k, "2020-01-01"] for k in ODD)])
    write_csv(root, "serum", 3, [["Remark", "lbCollectionDate", "x", "StudyNum"], *(["r,", "2020-01-02", "", k] for k in ODD)])
    write_csv(root, "plasma", 3, [["﻿Count", "StudyNum", "lbCollectionDate"], ["4", "P9", "n/a"]])
    write_csv(root, "cohort", 7, [["StudyNum"], *([k] for k in ODD)])
    write_csv(root, "delete", 2**28 - 1, [["StudyNum", "InventoryId"], ["no", "S1"], ["no", "S2"]])
    write_csv(root, "notes", 5, [["anything"], ["x"]])
    write_csv(root, "cohort", 8, [["StudyNum"]])
    uploads = read_uploads(spark, root)
    lines = uploads.lines.orderBy("line_id").collect()
    found = {}
    for r in lines:
        found.setdefault((r["kind"], r["batch_id"]), []).append((r["key_text"], r["date_text"], r["count_text"]))
    assert found == {
        ("serum", 1): [(k, "2020-01-01", None) for k in ODD],
        ("serum", 3): [(k, "2020-01-02", None) for k in ODD],
        ("plasma", 3): [("P9", "n/a", "4")],
        ("cohort", 7): [(k, None, None) for k in ODD],
        ("delete", 2**28 - 1): [("S1", None, None), ("S2", None, None)],
    }
    assert len({r["line_id"] for r in lines}) == len(lines)
    inv = load_inventory(spark, fixture_tables.write(spark, tempfile.mkdtemp(prefix="run-")))
    receipts = {(r["kind"], r["batch_id"]): tuple(r)[2:] for r in upload_receipts(inv, root).collect()}
    # Ten distinct keys without trailing spaces, blanks left out; only P1 is known.
    assert receipts[("serum", 1)] == receipts[("serum", 3)] == receipts[("cohort", 7)] == (12, 2, 9, 8)
    assert receipts[("cohort", 8)] == (0, 0, 0, 0) and receipts[("delete", 2**28 - 1)] == (2, 0, 2, 2)


def test_a_missing_column_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write_csv(root, "plasma", 2, [["StudyNum", "lbCollectionDate", "count"]])
    with pytest.raises(ValueError, match=r"batch_id=2/upload.csv lacks columns \['Count'\]"):
        read_uploads(spark, root)
    root = tempfile.mkdtemp(prefix="run-")
    write_csv(root, "cohort", 2, [["StudyNum", *"abcdef"]])
    with pytest.raises(ValueError, match="more than 5 columns"):
        read_uploads(spark, root, max_columns=5)
    assert read_uploads(spark, root, max_columns=7).lines.count() == 0


def test_uploaded_lists_serve_the_cohort_pull_and_the_delete(spark):
    folder = fixture_tables.write(spark, tempfile.mkdtemp(prefix="run-"))
    root = tempfile.mkdtemp(prefix="run-")
    write_csv(root, "cohort", 3, [["x", "StudyNum"], ["", "P3"], ["", "P2 "]])
    write_csv(root, "delete", 4, [["InventoryId"], ["S200"], ["S101 "], ["NOPE"]])
    inv = load_inventory(spark, folder)
    uploaded = inv.replace(request_line=read_uploads(spark, root).lines)
    picks = [sorted(map(tuple, cohort_pick_list(i, cohort_keys(i.request_line)).collect())) for i in (uploaded, inv)]
    assert picks[0] == picks[1] and picks[0]
    result = run_cascade_delete(uploaded, tempfile.mkdtemp(prefix="run-") + "/deletes")
    left = {r["id"] for r in snapshot_inventory(uploaded, result["snapshot"]).specimen.collect()}
    assert left == {r["id"] for r in inv.specimen.collect()} - {200, 101}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(row[-1] + 1, last[j + 1] + 1, last[j] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_pairs(spark):
    rnd = random.Random(5)

    def mistyped(key):
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randint(0, len(key))
            key = key[:at] + rnd.choice(["", "A", "b", "é", "0"]) + key[at + rnd.randint(0, 1):]
        return key

    known = ["".join(rnd.choices("Ab01é", k=rnd.choice([1, 2, 3, 6, 7, 38, 39, 40, 41, 42, 43, 90]))) for _ in range(150)]
    known = sorted(set(known))
    asked = [mistyped(rnd.choice(known)) for _ in range(250)] + ["", "  ", "x" * 300, known[0].swapcase()]
    inv = {
        "patient": spark.createDataFrame([(i, k, 1, fixture_tables.DEFAULT_TIME) for i, k in enumerate(known)], schemas.PATIENT),
        "request_line": spark.createDataFrame([(i, 1, ("serum", "cohort")[i % 2], k, None, None) for i, k in enumerate(asked)], schemas.REQUEST_LINE),
    }
    specimen = spark.createDataFrame([("unrelated",)], "inventory_id string")
    found = sorted(map(tuple, key_suggestions(inv["request_line"], inv["patient"], specimen).collect()))
    fold = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    expected = []
    for key in {k.rstrip(" ") for k in asked} - {""} - set(known):
        near = {k: distance(key.translate(fold), k.translate(fold)) for k in known}
        least = min(near.values())
        if least <= 2:
            expected += [("patient", key, k, least, sum(a.rstrip(" ") == key for a in asked)) for k, d in near.items() if d == least]
    assert found == sorted(expected) and len(found) > 100
