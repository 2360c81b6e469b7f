"""Cascade delete job: write the next snapshot of the five changed tables.

Plain Parquet tables cannot be updated in place, and overwriting a folder
that a job is reading destroys it.  The job therefore writes ``specimen``,
``dispatch_specimen``, ``dispatch``, ``collection_event`` and ``event_attr``
after the delete to a fresh snapshot folder, writes the audit, and only then appends the
snapshot to a log of committed snapshots.  Readers take the latest committed
snapshot, so a run that stops half-way is never seen.

Rewriting the largest table to remove a few rows is costly on a very large
inventory.  With ``rewrite=False`` the snapshot keeps only the removed-key
tables the job writes anyway (target specimens, emptied visits and shipments);
readers rebuild the five tables from the previous snapshot with anti-joins against
them (merge on read).  Chains of such snapshots add one anti-join each; a
rewriting delete, or ``plans.snapshot.write_snapshot`` of the current
inventory, ends them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vialtrack.operators.cascade import DeletePlan, dispatch_sizes as _dispatch_sizes
from vialtrack.operators.cascade import first_dispatch_per_target as _first_dispatch
from vialtrack.operators.cascade import target_dispatches as _target_dispatches
from vialtrack.operators.cascade import target_visits as _target_visits
from vialtrack.plans.export import build_export
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import append_log, refuse_input_overlap
from vialtrack.sources.requests import delete_keys, delete_lines
from vialtrack.sources.tables import Inventory, load_inventory, read_table

CHANGED_TABLES = ("specimen", "dispatch_specimen", "dispatch", "collection_event", "event_attr")
LOG_SCHEMA = "snapshot_id string, path string, source string, committed_at timestamp"


def run_cascade_delete(
    inv: Inventory, root: str, keys: DataFrame | None = None, rewrite: bool = True
) -> dict:
    """Delete the requested specimens and write the next snapshot below
    ``root``.  Returns the snapshot folder and its audit DataFrame.
    ``rewrite=False`` keeps only the removed-key tables (merge on read).

    The keys, the target specimens and the emptied visits are staged once as
    written tables, so every step reads the same sets and the number of Spark
    jobs does not grow with the number of ids.
    """
    spark = inv.spark
    refuse_input_overlap(root, inv.input_paths())
    snapshot_id = new_run_id()
    folder = f"{root.rstrip('/')}/snapshots/{snapshot_id}"
    keys = keys if keys is not None else delete_keys(inv.request_line)
    plan = DeletePlan(inv, keys).staged(folder)
    if rewrite:
        for name, frame in plan.tables_after().items():
            frame.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/{name}")
    spark.createDataFrame([("rewrite" if rewrite else "merge_on_read",)], "mode string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/_manifest")
    plan.audit().coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_audit")
    append_log(
        spark,
        f"{root.rstrip('/')}/_snapshot_log",
        {
            "snapshot_id": snapshot_id,
            "path": folder,
            "source": ",".join(sorted(inv.input_paths())),
            "committed_at": dt.datetime.now(),
        },
        LOG_SCHEMA,
    )
    return {"snapshot": folder, "audit": spark.read.parquet(f"{folder}/_audit")}


def _committed(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed delete snapshots, oldest first; none without a log."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/_snapshot_log")
    except AnalysisException:
        return []
    return [r["path"] for r in log.orderBy("committed_at").select("path").collect()]


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the most recently committed delete snapshot, if any."""
    return next(reversed(_committed(spark, root)), None)


def current_inventory(spark: SparkSession, source, root: str | None) -> Inventory:
    """The inventory at ``source`` after all deletes committed below ``root``.

    Deletes apply in order, from the last one that rewrote the tables.
    """
    inv = load_inventory(spark, source)
    folders = _committed(spark, root) if root else []
    rewritten = [i for i, folder in enumerate(folders) if _mode(spark, folder) == "rewrite"]
    for folder in folders[rewritten[-1] if rewritten else 0:]:
        inv = snapshot_inventory(inv, folder)
    return inv


def _mode(spark: SparkSession, folder: str) -> str:
    return spark.read.parquet(f"{folder}/_manifest").select("mode").first()["mode"]


def snapshot_inventory(inv: Inventory, folder: str) -> Inventory:
    """The inventory after a delete snapshot taken from ``inv``.

    A rewriting snapshot holds the five changed tables; a merge-on-read
    snapshot holds the removed keys, applied here to ``inv``'s tables.
    """
    spark = inv.spark
    if _mode(spark, folder) == "rewrite":
        return inv.replace(**{name: read_table(spark, f"{folder}/{name}", name) for name in CHANGED_TABLES})
    return inv.replace(**_snapshot_plan(inv, folder).tables_after())


def _snapshot_plan(inv: Inventory, folder: str) -> DeletePlan:
    """The delete of ``inv`` that wrote ``folder``, with the sets it staged there."""
    return DeletePlan(inv, *(inv.spark.read.parquet(f"{folder}/{name}") for name in ("_keys", "_targets", "_removed_visits", "_removed_dispatches")))


def _plan(spark: SparkSession, source: str) -> DeletePlan:
    return DeletePlan(load_inventory(spark, source))


def cascade_delete(spark: SparkSession, source: str) -> DataFrame:
    """Run the delete on the snapshot's delete lines; return rows per step."""
    inv = load_inventory(spark, source)
    return run_cascade_delete(inv, work_path(spark, "deletes"))["audit"]


def specimen_delete_log(spark: SparkSession, source: str) -> DataFrame:
    """Run the delete; return what each delete line removed, in file order."""
    inv = load_inventory(spark, source)
    folder = run_cascade_delete(inv, work_path(spark, "deletes"))["snapshot"]
    return _snapshot_plan(inv, folder).log(delete_lines(inv.request_line))


def dispatch_after_delete(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).dispatch_after()


def export_after_delete(spark: SparkSession, source: str) -> DataFrame:
    """Run the delete, then rebuild the export from the new snapshot only."""
    inv = load_inventory(spark, source)
    result = run_cascade_delete(inv, work_path(spark, "deletes"))
    return build_export(snapshot_inventory(inv, result["snapshot"]))


def specimen_after_delete(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).specimen_after()


def collection_event_after_delete(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).collection_event_after()


def dispatch_specimen_after_delete(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).dispatch_specimen_after()


def event_attr_after_delete(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).event_attr_after()


def delete_removed_specimens(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).removed_specimens()


def delete_removed_dispatch_links(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).removed_links()


def delete_removed_dispatches(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).removed_dispatches()


def delete_removed_visits(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).removed_visits()


def delete_removed_event_attrs(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).removed_event_attrs()


def delete_unknown_ids(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).unknown_ids()


def delete_root_cleared(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).root_cleared()


def delete_dangling_references(spark: SparkSession, source: str) -> DataFrame:
    return _plan(spark, source).dangling()


def target_dispatches(spark: SparkSession, source: str) -> DataFrame:
    plan = _plan(spark, source)
    return _target_dispatches(plan.inv.dispatch_specimen, plan.target_ids)


def target_visits(spark: SparkSession, source: str) -> DataFrame:
    plan = _plan(spark, source)
    return _target_visits(plan.inv.specimen, plan.keys, plan.inv.collection_event)


def first_dispatch_per_target(spark: SparkSession, source: str) -> DataFrame:
    plan = _plan(spark, source)
    return _first_dispatch(plan.inv.dispatch_specimen, plan.target_ids)


def dispatch_sizes(spark: SparkSession, source: str) -> DataFrame:
    plan = _plan(spark, source)
    return _dispatch_sizes(plan.inv.dispatch_specimen, plan.target_ids).select(
        "dispatch_id", "links", "links_after"
    )
