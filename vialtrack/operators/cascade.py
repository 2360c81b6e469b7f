"""Cascade delete, expressed as set differences over whole tables.

Requested inventory ids select target specimens, whatever their status.
Deleting them removes all their shipment links; a shipment or visit that the
delete touches and leaves empty is removed too, and a removed visit takes its
attributes with it.  Patients, positions and descendants are not deleted:
references to deleted specimens are reported, not cascaded.

Every removed-key set is derived from the unchanged input, so one batch of
ids costs a fixed number of joins however many ids it holds, and applying a
batch equals applying its ids one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrack.sources.requests import delete_keys

#: Up to so many requested ids, some 100 MB in memory, are sent to every executor.
BROADCAST_KEYS = 1_000_000


def targets(specimen: DataFrame, keys: DataFrame) -> DataFrame:
    """Specimens whose inventory id equals a key exactly."""
    k = keys.select(F.col("inventory_id").alias("key"))
    return specimen.join(k, F.col("inventory_id") == F.col("key"), "left_semi")


def target_ids(specimen: DataFrame, keys: DataFrame) -> DataFrame:
    return targets(specimen, keys).select(F.col("id").alias("target_id"))


def removed_specimens(specimen: DataFrame, keys: DataFrame) -> DataFrame:
    return targets(specimen, keys).select(
        "id", "inventory_id", "top_specimen_id", "collection_event_id", "activity_status_id"
    )


def unknown_ids(specimen: DataFrame, keys: DataFrame) -> DataFrame:
    """Keys that name no specimen (exact, case-sensitive)."""
    known = specimen.select(F.col("inventory_id").alias("known"))
    return keys.select("inventory_id").join(
        known, F.col("inventory_id") == F.col("known"), "left_anti"
    )


def root_cleared(specimen: DataFrame, keys: DataFrame) -> DataFrame:
    """Targets whose root pointer the delete clears before removing them."""
    return (
        targets(specimen, keys)
        .where(F.col("top_specimen_id").isNotNull())
        .select(F.col("id").alias("specimen_id"), F.col("top_specimen_id").alias("old_top_specimen_id"))
    )


def removed_links(dispatch_specimen: DataFrame, tids: DataFrame) -> DataFrame:
    """Every shipment link of a target, duplicates and second shipments included."""
    return dispatch_specimen.join(
        tids, F.col("specimen_id") == F.col("target_id"), "left_semi"
    ).select("id", "dispatch_id", "specimen_id")


def dispatch_sizes(dispatch_specimen: DataFrame, tids: DataFrame) -> DataFrame:
    """Links per shipment before and after removing the targets' links."""
    flagged = dispatch_specimen.join(
        tids, F.col("specimen_id") == F.col("target_id"), "left"
    ).withColumn("_removed", F.col("target_id").isNotNull())
    return flagged.groupBy("dispatch_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(~F.col("_removed"), F.lit(1))).alias("links_after"),
        F.count(F.when(F.col("_removed"), F.lit(1))).alias("links_removed"),
    )


def removed_dispatches(dispatch_specimen: DataFrame, tids: DataFrame) -> DataFrame:
    """Touched shipments left with no link.  Every touched shipment is
    checked; untouched shipments are never removed."""
    touched = removed_links(dispatch_specimen, tids).select(
        F.col("dispatch_id").alias("touched_id")
    ).distinct()
    sizes = dispatch_sizes(
        dispatch_specimen.join(touched, F.col("dispatch_id") == F.col("touched_id"), "left_semi"), tids
    )
    return sizes.where((F.col("links_after") == 0) & (F.col("links_removed") > 0)).select(
        "dispatch_id", "links_removed"
    )


def target_dispatches(dispatch_specimen: DataFrame, tids: DataFrame) -> DataFrame:
    """Each target's shipments, with its number of links to each."""
    return (
        removed_links(dispatch_specimen, tids)
        .groupBy("specimen_id", "dispatch_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def first_dispatch_per_target(dispatch_specimen: DataFrame, tids: DataFrame) -> DataFrame:
    """One shipment per target, the lowest id, and how many it is in."""
    return (
        removed_links(dispatch_specimen, tids)
        .groupBy("specimen_id")
        .agg(F.min("dispatch_id").alias("dispatch_id"), F.count_distinct("dispatch_id").alias("shipments"))
    )


def target_visits(specimen: DataFrame, keys: DataFrame, collection_event: DataFrame) -> DataFrame:
    """Targets whose visit exists, with that visit and its patient."""
    visits = collection_event.select(F.col("id").alias("visit_id"), "patient_id")
    return (
        targets(specimen, keys)
        .join(visits, F.col("collection_event_id") == F.col("visit_id"))
        .select(F.col("id").alias("specimen_id"), "collection_event_id", "patient_id")
    )


def removed_visits(specimen: DataFrame, keys: DataFrame, collection_event: DataFrame) -> DataFrame:
    """Touched visits that no remaining specimen (any status) names."""
    return removed_visits_of(specimen, targets(specimen, keys), collection_event)


def removed_visits_of(specimen: DataFrame, target_rows: DataFrame, collection_event: DataFrame) -> DataFrame:
    """Visits of ``target_rows`` left without any specimen once they go.

    Only specimens of touched visits are looked at: the survivors are
    semi-joined to the touched visits before being de-duplicated.
    """
    visits = collection_event.select(F.col("id").alias("visit_id"))
    touched = (
        target_rows.join(visits, F.col("collection_event_id") == F.col("visit_id"))
        .select(F.col("collection_event_id").alias("touched_id"))
        .distinct()
    )
    # Narrow to the touched visits first (a small set), then drop targets.
    survivors = (
        specimen.select("id", F.col("collection_event_id").alias("kept_visit"))
        .join(touched, F.col("kept_visit") == F.col("touched_id"), "left_semi")
        .join(target_rows.select(F.col("id").alias("tid")), F.col("id") == F.col("tid"), "left_anti")
        .select("kept_visit")
        .distinct()
    )
    emptied = touched.join(survivors, F.col("touched_id") == F.col("kept_visit"), "left_anti")
    return collection_event.join(emptied, F.col("id") == F.col("touched_id")).select(
        F.col("id").alias("collection_event_id"), "patient_id", "visit_number"
    )


def removed_event_attrs(event_attr: DataFrame, visits_removed: DataFrame) -> DataFrame:
    gone = visits_removed.select(F.col("collection_event_id").alias("gone_visit"))
    return event_attr.join(gone, F.col("collection_event_id") == F.col("gone_visit"), "left_semi").select(
        "id", "collection_event_id", "study_event_attr_id"
    )


def visit_sizes(specimen: DataFrame, collection_event: DataFrame) -> DataFrame:
    """Specimens per visit (any status) and how many are active; 0 for none.

    Specimens are counted per visit before meeting the visit table, so a
    visit holding a large share of all specimens is pre-aggregated on every
    task instead of being shuffled whole.
    """
    counts = specimen.groupBy(F.col("collection_event_id").alias("counted_visit")).agg(
        F.count(F.lit(1)).alias("specimens"),
        F.count(F.when(F.col("activity_status_id") == 1, F.lit(1))).alias("active"),
    )
    return collection_event.select(F.col("id").alias("collection_event_id")).join(
        counts, F.col("collection_event_id") == F.col("counted_visit"), "left"
    ).select(
        "collection_event_id",
        F.coalesce("specimens", F.lit(0).cast("long")).alias("specimens"),
        F.coalesce("active", F.lit(0).cast("long")).alias("active"),
    )


def dangling_references(specimen: DataFrame, specimen_position: DataFrame, tids: DataFrame) -> DataFrame:
    """References left pointing at deleted specimens (deliberately kept)."""
    parts = []
    for column in ("top_specimen_id", "parent_specimen_id"):
        # Rows pointing at a target are few; find them first, then drop targets.
        refs = specimen.join(tids, F.col(column) == F.col("target_id"), "left_semi").join(
            tids, F.col("id") == F.col("target_id"), "left_anti"
        )
        parts.append(
            refs.select(
                F.lit("specimen").alias("source_table"),
                F.col("id").alias("row_id"),
                F.lit(column).alias("source_column"),
                F.col(column).alias("deleted_id"),
            )
        )
    pos = specimen_position.join(tids, F.col("specimen_id") == F.col("target_id"), "left_semi")
    parts.append(
        pos.select(
            F.lit("specimen_position").alias("source_table"),
            F.col("id").alias("row_id"),
            F.lit("specimen_id").alias("source_column"),
            F.col("specimen_id").alias("deleted_id"),
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class DeletePlan:
    """All removed-key sets and the tables after a delete, from one input.

    ``keys`` is a one-column table of requested inventory ids (trimmed,
    distinct).  Nothing runs until a result is used.
    """

    def __init__(self, inv, keys: DataFrame | None = None, targets: DataFrame | None = None,
                 visits_removed: DataFrame | None = None, dispatches_removed: DataFrame | None = None):
        self.inv = inv
        self.keys = self._named = keys if keys is not None else delete_keys(inv.request_line)
        self._targets = targets
        self._visits_removed = visits_removed
        self._dispatches_removed = dispatches_removed

    def staged(self, folder: str) -> "DeletePlan":
        """The same plan with keys, targets, and the visits and shipments that
        go with them written once to ``folder`` and read back, so later steps
        share them instead of re-deriving them from the large tables.  The
        specimens, all columns of them, are not shuffled to meet the keys
        unless those are very many."""
        spark = self.inv.spark
        self.keys.write.mode("errorifexists").parquet(f"{folder}/_keys")
        keys = spark.read.parquet(f"{folder}/_keys")
        named = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
        removed_specimens(self.inv.specimen, named).write.mode("errorifexists").parquet(f"{folder}/_targets")
        staged_targets = spark.read.parquet(f"{folder}/_targets")
        plan = DeletePlan(self.inv, keys, staged_targets)
        plan.removed_visits().write.mode("errorifexists").parquet(f"{folder}/_removed_visits")
        plan.removed_dispatches().write.mode("errorifexists").parquet(f"{folder}/_removed_dispatches")
        emptied = [spark.read.parquet(f"{folder}/{name}") for name in ("_removed_visits", "_removed_dispatches")]
        plan = DeletePlan(self.inv, keys, staged_targets, *emptied)
        plan._named = named
        return plan

    def targets(self) -> DataFrame:
        if self._targets is not None:
            return self._targets
        return removed_specimens(self.inv.specimen, self.keys)

    @property
    def target_ids(self) -> DataFrame:
        return self.targets().select(F.col("id").alias("target_id"))

    def removed_specimens(self) -> DataFrame:
        return self.targets()

    def unknown_ids(self) -> DataFrame:
        return unknown_ids(self.targets(), self.keys)

    def root_cleared(self) -> DataFrame:
        return (
            self.targets()
            .where(F.col("top_specimen_id").isNotNull())
            .select(F.col("id").alias("specimen_id"), F.col("top_specimen_id").alias("old_top_specimen_id"))
        )

    def removed_links(self) -> DataFrame:
        return removed_links(self.inv.dispatch_specimen, self.target_ids)

    def removed_dispatches(self) -> DataFrame:
        if self._dispatches_removed is not None:
            return self._dispatches_removed
        return removed_dispatches(self.inv.dispatch_specimen, self.target_ids)

    def removed_visits(self) -> DataFrame:
        if self._visits_removed is not None:
            return self._visits_removed
        return removed_visits_of(self.inv.specimen, self.targets(), self.inv.collection_event)

    def removed_event_attrs(self) -> DataFrame:
        return removed_event_attrs(self.inv.event_attr, self.removed_visits())

    def dangling(self) -> DataFrame:
        return dangling_references(self.inv.specimen, self.inv.specimen_position, self.target_ids)

    def specimen_after(self) -> DataFrame:
        named = self._named.select(F.col("inventory_id").alias("key"))
        return self.inv.specimen.join(named, F.col("inventory_id") == F.col("key"), "left_anti")

    def dispatch_specimen_after(self) -> DataFrame:
        return self.inv.dispatch_specimen.join(
            self.target_ids, F.col("specimen_id") == F.col("target_id"), "left_anti"
        )

    def collection_event_after(self) -> DataFrame:
        gone = self.removed_visits().select(F.col("collection_event_id").alias("gone_visit"))
        return self.inv.collection_event.join(gone, F.col("id") == F.col("gone_visit"), "left_anti")

    def event_attr_after(self) -> DataFrame:
        gone = self.removed_visits().select(F.col("collection_event_id").alias("gone_visit"))
        return self.inv.event_attr.join(
            gone, F.col("collection_event_id") == F.col("gone_visit"), "left_anti"
        )

    def dispatch_after(self) -> DataFrame:
        """Shipments that remain: all but those the delete empties, so earlier empty ones stay."""
        gone = self.removed_dispatches().select(F.col("dispatch_id").alias("gone_dispatch"))
        return self.inv.dispatch.join(gone, F.col("id") == F.col("gone_dispatch"), "left_anti")

    def tables_after(self) -> dict[str, DataFrame]:
        """Every table the delete changes, as it leaves it."""
        return {
            "specimen": self.specimen_after(),
            "dispatch_specimen": self.dispatch_specimen_after(),
            "dispatch": self.dispatch_after(),
            "collection_event": self.collection_event_after(),
            "event_attr": self.event_attr_after(),
        }

    def log(self, lines: DataFrame) -> DataFrame:
        """What each of ``lines`` (``line_id``, ``batch_id``, ``inventory_id``) removes when they run in order.

        The first line that names a specimen deletes it.  A shipment or visit
        goes with the last of its specimens, so its line is the highest among
        theirs; no line has to wait for another.
        """
        first = lines.groupBy(F.col("inventory_id").alias("key")).agg(F.min("line_id").alias("line"))
        deleted = self.targets().join(first, F.col("inventory_id") == F.col("key")).select(
            F.col("id").alias("deleted_id"), F.col("collection_event_id").alias("deleted_visit"), "line"
        )
        links = self.inv.dispatch_specimen.join(deleted, F.col("specimen_id") == F.col("deleted_id"))
        emptied = self.removed_dispatches().select(F.col("dispatch_id").alias("emptied_id"))
        dispatches = (
            links.groupBy("dispatch_id").agg(F.max("line").alias("line"))
            .join(emptied, F.col("dispatch_id") == F.col("emptied_id"), "left_semi")
        )
        visits = (
            deleted.groupBy("deleted_visit").agg(F.max("line").alias("line"))
            .join(self.removed_visits(), F.col("deleted_visit") == F.col("collection_event_id"))
            .select("deleted_visit", "line")
        )
        attrs = self.inv.event_attr.join(visits, F.col("collection_event_id") == F.col("deleted_visit"))
        steps = {"specimens": deleted, "dispatch_links": links, "dispatches": dispatches, "visits": visits, "event_attrs": attrs}
        out = lines
        for step, removed in steps.items():
            counts = removed.groupBy(F.col("line").alias("_line")).agg(F.count(F.lit(1)).alias(step))
            out = out.join(counts, F.col("line_id") == F.col("_line"), "left").drop("_line")
        return out.fillna(0, list(steps))

    def audit(self) -> DataFrame:
        """Rows affected per step, zero included, as one small job."""
        dangling = self.dangling()
        steps = [
            ("root_cleared", self.root_cleared()),
            ("dispatch_links_deleted", self.removed_links()),
            ("specimens_deleted", self.removed_specimens()),
            ("dispatches_deleted", self.removed_dispatches()),
            ("event_attrs_deleted", self.removed_event_attrs()),
            ("visits_deleted", self.removed_visits()),
            ("ids_not_found", self.unknown_ids()),
            ("dangling_positions", dangling.where(F.col("source_table") == "specimen_position")),
            (
                "dangling_roots",
                dangling.where(
                    (F.col("source_table") == "specimen") & (F.col("source_column") == "top_specimen_id")
                ),
            ),
        ]
        out = None
        for step, frame in steps:
            row = frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "rows")
            out = row if out is None else out.unionByName(row)
        return out
