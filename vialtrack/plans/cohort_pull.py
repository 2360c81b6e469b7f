"""Cohort pull: one stored PlasmaL1000 specimen per visit for listed patients.

Each cohort file (a ``request_line`` batch of kind ``cohort``) is a separate
cohort; patient numbers are taken as a table of keys and joined, never
spliced into query text.  The pick list is written with a header, sorted by
patient number, visit number and draw date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialtrack.operators.cohort import cohort_keys
from vialtrack.operators.cohort import cohort_misses as _misses
from vialtrack.operators.cohort import cohort_pick_list as _pick_list
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import write_report_csv
from vialtrack.sources.tables import Inventory, load_inventory

PICK_ORDER = ["pnumber", "visit_number", "date_drawn"]


def write_cohort_pick_list(inv: Inventory, path: str) -> DataFrame:
    """Write the pick list of each cohort file to ``path/batch_id=<file>``, sorted; return all picks."""
    picks = _pick_list(inv, cohort_keys(inv.request_line))
    write_report_csv(picks, path, PICK_ORDER, by="batch_id")
    return picks


def cohort_pick_list(spark: SparkSession, source: str) -> DataFrame:
    """Run the cohort pull, write its pick lists and return them."""
    return write_cohort_pick_list(load_inventory(spark, source), work_path(spark, "pulls", "cohort", new_run_id()))


def cohort_misses(spark: SparkSession, source: str) -> DataFrame:
    """Cohort patients for whom the cohort pull picked nothing, and why."""
    inv = load_inventory(spark, source)
    keys = cohort_keys(inv.request_line)
    return _misses(inv, keys, _pick_list(inv, keys))
