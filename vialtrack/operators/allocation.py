"""Sharing out specimens among requests, so that none is promised twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vialtrack.operators.matching import DAY_TOLERANCE
from vialtrack.operators.numbering import number_by_id
from vialtrack.session import new_run_id, work_path


def _rivals(requests: DataFrame, days: int) -> DataFrame:
    """Requests with ``_day``, ``_skip`` and ``_reach``.

    Requests of one patient and day have the same candidates, so this one's
    specimens come after the ``_skip`` that earlier ones of its day take; null
    where one of them has no quota and leaves none.

    Requests of one patient more than two date bands apart share no specimen.
    Within an unbroken run of dates, requests up to this one take ``_reach``
    specimens at most, so this one finds its own among that many of its
    candidates; null where a request without quota is among them.
    """
    by_date = Window.partitionBy("pnumber").orderBy("request_date", "request_id")
    apart = F.datediff("request_date", F.lag("request_date").over(by_date)) > 2 * days
    rows = requests.where("request_date is not null").withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
    rows = rows.withColumn("_run", F.sum("_apart").over(by_date))
    wanted = F.greatest(F.col("quota"), F.lit(0)).cast("long")
    served = Window.partitionBy("pnumber", "_run").orderBy("request_id")
    earlier = Window.partitionBy("pnumber", "request_date").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)

    def total(window: WindowSpec) -> Column:
        open_ended = F.coalesce(F.max(F.col("quota").isNull()).over(window), F.lit(False))
        return F.when(~open_ended, F.coalesce(F.sum(wanted).over(window), F.lit(0)))

    return rows.select(
        F.col("request_id").alias("_request"), F.col("request_date").alias("_day"), total(earlier).alias("_skip"), total(served).alias("_reach")
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def allocate(requests: DataFrame, candidates: DataFrame, days: int = DAY_TOLERANCE) -> DataFrame:
    """Serve requests in order of ``request_id``: each takes its lowest free specimens, up to its quota.

    A null quota takes all free candidates, 0 or less none.  Returns one row
    for each specimen taken.  Requests of one patient and date must have the
    same candidates.

    All requests choose at once, leaving out what earlier requests of other
    days chose in the round before, until no choice changes.  A request's choice
    is final once those of all earlier ones are, so the rounds end, with the
    result of serving one request after the other.  No patient's requests or
    candidates come into one task.
    """
    staging = work_path(requests.sparkSession, "allocations", new_run_id())
    # One row per request and specimen, whatever the number of its positions.
    single = candidates.select("request_id", "specimen_id", "pnumber", "inventory_id", "quota").distinct()
    ranked = number_by_id(single, "specimen_id", group=("request_id",), name="_rank")
    rows = ranked.join(_rivals(requests, days), F.col("request_id") == F.col("_request"))
    rows = rows.where("(quota is null or quota > 0) and _skip is not null and (_reach is null or _rank <= _reach)")
    rows = _written(rows.drop("_request", "_rank", "_reach"), f"{staging}/candidates")

    free, state, turn = rows, None, 0
    while True:
        placed = number_by_id(free, "specimen_id", group=("request_id",), name="_place")
        chosen = placed.where("_place > _skip and (quota is null or _place <= _skip + quota)")
        chosen = _written(chosen.withColumn("pick_rank", (F.col("_place") - F.col("_skip")).cast("int")).drop("_place"), f"{staging}/{turn}")
        now = chosen.agg(F.count(F.lit(1)), F.sum(F.xxhash64("request_id", "specimen_id").cast("decimal(38,0)"))).first()
        if now == state:
            return chosen.select("request_id", "specimen_id", "pick_rank", "pnumber", "inventory_id")
        state, turn = now, turn + 1
        # A specimen is chosen on as many days as a date band has, so its list stays short.
        first = chosen.groupBy("specimen_id", "_day").agg(F.min("request_id").alias("request"))
        first = first.groupBy(F.col("specimen_id").alias("_specimen")).agg(F.collect_list(F.struct("_day", "request")).alias("_chosen"))
        lost = F.exists("_chosen", lambda c: (c["_day"] != F.col("_day")) & (c["request"] < F.col("request_id")))
        free = rows.join(first, F.col("specimen_id") == F.col("_specimen"), "left").where(~F.coalesce(lost, F.lit(False))).drop("_specimen", "_chosen")
