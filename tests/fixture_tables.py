"""A hand-made inventory exercising the edge cases of every job.

All names and numbers are made up for the tests.  Every specimen has
inventory id ``S`` + id, centre 1 and no quantity; a blank draw time means
2020-06-01 00:00.
"""

from __future__ import annotations

import datetime as dt

from vialtrack import schemas

T = dt.datetime
DEFAULT_TIME = T(2020, 6, 1)

# id, root, visit, type, status, created_at, container, position
SPECIMENS = [
    (100, 100, 10, 1, 2, T(2020, 1, 10, 23, 30), None, None),
    (101, 100, 10, 2, 1, None, 2, "A1"),
    (102, 100, 10, 2, 1, None, 3, "A2"),
    (103, 100, 10, 2, 1, None, 4, "A3"),
    (104, 100, 10, 2, 1, None, None, None),
    (105, 100, 10, 2, 2, None, 2, "A4"),
    (106, 100, 10, 3, 1, None, 2, "A5"),
    (107, 100, 10, 3, 1, None, 5, "A6"),
    (108, None, 10, 2, 1, None, 2, "A7"),
    (109, 100, None, 2, 1, None, 2, "A8"),
    (110, 110, 11, 1, 2, T(2020, 1, 14, 9, 0), None, None),
    (111, 110, 11, 2, 1, None, 2, None),
    (200, 200, 20, 1, 1, T(2020, 2, 1), None, None),
    (300, 300, 30, 1, 2, T(2020, 3, 1), None, None),
    (301, 300, 30, 4, 1, None, 2, "B1"),
    (302, 300, 30, 4, 1, None, 2, "B2"),
    (303, 300, 30, 2, 1, None, 2, "B3"),
]

# line id, batch, kind, key, date, count
REQUEST_LINES = [
    (1, 1, "serum", "P1", "2020-01-05", None),
    (2, 1, "serum", "P1", "2020-01-04", None),
    (3, 1, "serum", "P1", "2020-01-15", None),
    (4, 1, "serum", "P3", "2020-03-01", None),
    (5, 1, "serum", "P1", "not-a-date", None),
    (6, 1, "serum", "P1 ", "2020-01-05", None),
    (11, 2, "plasma", "P1", "2020-01-05", "1"),
    (12, 2, "plasma", "P1", "2020-01-04", "1"),
    (13, 2, "plasma", "P1", "2020-01-15", "0"),
    (14, 2, "plasma", "P3", "2020-03-01", "1"),
    (15, 2, "plasma", "P1", "not-a-date", "1"),
    (16, 2, "plasma", "P1", "2020-01-05", "9"),
    (21, 3, "cohort", "P3", None, None),
    (22, 3, "cohort", "P3", None, None),
    (23, 3, "cohort", "P2", None, None),
    (31, 4, "delete", "S200", None, None),
    (32, 4, "delete", "S101", None, None),
    (33, 4, "delete", "NOPE", None, None),
    (34, 4, "delete", "S200 ", None, None),
]


def rows() -> dict[str, list[tuple]]:
    specimen, positions = [], []
    for sid, root, visit, type_id, status, created, container, pos in SPECIMENS:
        specimen.append(
            (sid, f"S{sid}", root, visit, visit, None, None, 1, type_id, 1, status,
             created or DEFAULT_TIME, None, 1)
        )
        if container is not None:
            positions.append((sid * 10, sid, container, 1, 1, pos))
    return {
        "specimen": specimen,
        "specimen_position": positions,
        "specimen_type": [
            (1, "Blood (long)", "Blood"),
            (2, "SerumG100 (long)", "SerumG100"),
            (3, "Plasma (long)", "Plasma"),
            (4, "PlasmaL1000 (long)", "PlasmaL1000"),
        ],
        "study": [(1, "KDCS", "Study one"), (2, "OTHER", "Study two")],
        "center": [(1, "C1")],
        "container_type": [(1, "FRZ"), (2, "BOX")],
        "collection_event": [(10, 1, 1, 1), (11, 1, 2, 1), (20, 2, 1, 1), (30, 3, 1, 1), (40, 3, 2, 1)],
        "patient": [(1, "P1", 1, DEFAULT_TIME), (2, "P2", 1, DEFAULT_TIME), (3, "P3", 2, DEFAULT_TIME)],
        "event_attr": [(1, 20, 1, "a"), (2, 20, 1, None), (3, 10, 1, "c"), (4, 40, 1, "d")],
        "container": [
            (1, "01", 1, 1),
            (2, "01AA01", 1, 2),
            (3, "SSBH08", None, 2),
            (4, "SSAA01", None, 2),
            (5, "ssAA01", 1, 2),
        ],
        "dispatch_specimen": [(1, 1, 200, 1), (2, 2, 200, 1), (3, 3, 101, 1), (4, 3, 102, 1)],
        "dispatch": [(1, DEFAULT_TIME, "W1"), (2, None, None), (3, DEFAULT_TIME, "W1"), (4, DEFAULT_TIME, "never filled")],
        "request_line": REQUEST_LINES,
    }


def write(spark, folder: str) -> str:
    """Write the fixture as ``<folder>/<table>.parquet``; returns ``folder``."""
    for name, data in rows().items():
        spark.createDataFrame(data, schemas.TABLES[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
