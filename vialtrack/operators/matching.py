"""Matching dated requests to stored specimens.

A request names a patient and a draw date.  It matches every specimen of that
patient whose root was drawn within ``days`` calendar days of the date, both
ends included — not only the nearest.

The date band is turned into an equi-join: each request is expanded into the
``2 * days + 1`` calendar days of its band, and joined on (patient, day) with
the specimens' draw day.  This avoids a join on the patient alone with a
range filter afterwards, which would pair every request of a patient with
every specimen of that patient before filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialtrack.functions import allow_listed_storage, day_text, report_label, unmatched_message
from vialtrack.operators.details import specimen_details
from vialtrack.operators.filters import ACTIVE, DEFAULT_STUDY
from vialtrack.operators.lineage import hashed, subjects, with_root
from vialtrack.operators.numbering import number_by_id
from vialtrack.sources.tables import Inventory

DAY_TOLERANCE = 5

CANDIDATE_COLUMNS = (
    "request_id",
    "specimen_id",
    "day_offset",
    "pnumber",
    "visit_number",
    "date_drawn",
    "inventory_id",
    "specimen_type",
    "centre",
    "container_id",
    "label",
    "top_container_type",
)

PICK_COLUMNS = (
    "request_id",
    "specimen_id",
    "pnumber",
    "visit_number",
    "date_drawn",
    "inventory_id",
    "specimen_type",
    "centre",
    "label",
    "top_container_type",
)


def request_days(requests: DataFrame, days: int = DAY_TOLERANCE) -> DataFrame:
    """One row per dated request and calendar day of its band; the
    request's other columns ride along."""
    band = F.sequence(F.date_sub("request_date", days), F.date_add("request_date", days))
    carried = [c for c in requests.columns if c != "pnumber"]
    return requests.where(F.col("request_date").isNotNull()).select(
        *carried,
        F.col("pnumber").alias("request_pnumber"),
        F.explode(band).alias("band_day"),
    )


def band_join(
    requests: DataFrame, rows: DataFrame, days: int = DAY_TOLERANCE, bucket: str | None = None
) -> DataFrame:
    """Pair requests with ``rows`` (having ``pnumber`` and ``date_drawn``) in
    the date band; adds ``day_offset`` = draw day minus requested day.

    ``bucket`` names a column both sides carry that is a function of the
    patient number (for example the partition column of a written table);
    joining on it as well lets Spark prune the partitions of ``rows`` that
    no request can reach.
    """
    req = request_days(requests, days)
    drawn = rows.withColumn("_draw_day", F.to_date("date_drawn"))
    cond = (F.col("request_pnumber") == F.col("pnumber")) & (F.col("band_day") == F.col("_draw_day"))
    if bucket is not None:
        req = req.withColumnRenamed(bucket, "_request_bucket")
        cond = cond & (F.col("_request_bucket") == F.col(bucket))
    matched = req.join(drawn, cond)
    return matched.withColumn("day_offset", F.datediff("_draw_day", "request_date")).drop(
        "request_pnumber", "band_day", "_draw_day", "_request_bucket"
    )


def requested_subjects(inv: Inventory, requests: DataFrame, study: str | None) -> DataFrame:
    """Visits of the requested patients (optionally of one study only)."""
    subject = subjects(inv.collection_event, inv.patient, inv.study)
    if study is not None:
        subject = subject.where(F.col("study") == F.lit(study))
    wanted = requests.where(F.col("request_date").isNotNull()).select(
        F.col("pnumber").alias("wanted_pnumber")
    ).distinct()
    return subject.join(wanted, F.col("pnumber") == F.col("wanted_pnumber"), "left_semi")


def date_band_matches(inv: Inventory, requests: DataFrame, days: int = DAY_TOLERANCE) -> DataFrame:
    """Every (request, specimen) of the request's patient whose root was drawn
    within the band, before any type, status, study or storage filter."""
    subject = requested_subjects(inv, requests, None)
    own = inv.specimen.select(
        F.col("id").alias("specimen_id"), "top_specimen_id", "collection_event_id"
    ).join(hashed(subject), F.col("collection_event_id") == F.col("visit_id"))
    rooted = with_root(own.select("specimen_id", "top_specimen_id", "pnumber").hint("shuffle_hash"), inv.specimen, "inner")
    return band_join(requests, rooted, days).select("request_id", "specimen_id", "day_offset")


def eligible_details(
    inv: Inventory,
    types,
    study: str = DEFAULT_STUDY,
    storage_rule=allow_listed_storage,
    status: int = ACTIVE,
    subject: DataFrame | None = None,
) -> DataFrame:
    """Detail rows a pull may match: active, rooted, of the given types and
    study, stored under the storage rule.  ``subject`` can narrow the visits
    (for example to requested patients)."""
    if subject is None:
        subject = subjects(inv.collection_event, inv.patient, inv.study)
        if study is not None:
            subject = subject.where(F.col("study") == F.lit(study))
    spec = inv.specimen.where(F.col("activity_status_id") == status)
    details = specimen_details(
        inv, specimens=spec, subject=subject, root_how="inner", storage_how="inner",
    )
    return details.where(
        F.col("specimen_type").isin(list(types)) & storage_rule(F.col("container_label"))
    )


def match_requests(
    requests: DataFrame, eligible: DataFrame, days: int = DAY_TOLERANCE, bucket: str | None = None
) -> DataFrame:
    """Candidate rows: each dated request with every eligible row of its
    patient drawn within the band."""
    reqs = requests.select("request_id", "pnumber", "request_date", "quota", *([bucket] if bucket else []))
    matched = band_join(reqs, eligible, days, bucket)
    return matched.select(
        *CANDIDATE_COLUMNS[:-2],
        report_label(F.col("container_label"), F.col("position_string")).alias("label"),
        "top_container_type",
        "position_string",
        "quota",
    )


def pull_candidates(
    inv: Inventory,
    requests: DataFrame,
    types,
    study: str = DEFAULT_STUDY,
    days: int = DAY_TOLERANCE,
    storage_rule=allow_listed_storage,
    status: int = ACTIVE,
    subject: DataFrame | None = None,
) -> DataFrame:
    """Stored specimens of the given types matching each dated request.

    One row per request and matching detail row (a specimen in two positions
    gives two rows).  Rows carry the request's ``quota`` and the
    ``position_string`` used to order picks.  Visits are first narrowed to
    the requested patients (``subject``, by default derived here), so the
    large joins only see their specimens.
    """
    if subject is None:
        subject = requested_subjects(inv, requests, study)
    eligible = eligible_details(
        inv, types, study, storage_rule, status, subject=subject)
    return match_requests(requests, eligible, days)


def pick_list(candidates: DataFrame) -> DataFrame:
    """Every candidate, with the draw date as text."""
    return candidates.select(
        *[day_text(F.col(c)).alias(c) if c == "date_drawn" else F.col(c) for c in PICK_COLUMNS]
    )


def quota_picks(candidates: DataFrame) -> DataFrame:
    """At most ``quota`` candidates per request, lowest specimen id first.

    Ties between a specimen's positions are broken by container id, then
    position (NULL first).  A NULL quota keeps all candidates; 0 or less
    keeps none; a shortfall keeps what there is.  Requests are independent.
    """
    ranked = number_by_id(
        candidates, "specimen_id", ties=("container_id", "position_string"), group=("request_id",), name="pick_rank"
    )
    picks = ranked.where(F.col("quota").isNull() | (F.col("pick_rank") <= F.col("quota")))
    return picks.select(
        *[day_text(F.col(c)).alias(c) if c == "date_drawn" else F.col(c) for c in PICK_COLUMNS],
        F.col("pick_rank").cast("int").alias("pick_rank"),
    )


def type_counts(candidates: DataFrame) -> DataFrame:
    """Candidates per request and type, whatever the quota.

    Visit and draw date come from the group's lowest specimen id, so two
    visits inside one band share a row.  Partial aggregation keeps a large
    request from landing on one task.
    """
    first = F.min(F.struct("specimen_id", "visit_number", "date_drawn")).alias("_first")
    grouped = candidates.groupBy("request_id", "pnumber", "specimen_type").agg(
        F.count(F.lit(1)).alias("specimen_count"), first
    )
    return grouped.select(
        "request_id",
        "pnumber",
        F.col("_first.visit_number").alias("visit_number"),
        day_text(F.col("_first.date_drawn")).alias("date_drawn"),
        "specimen_type",
        "specimen_count",
    )


def unmatched(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Requests with no candidate, judged before any quota."""
    hit = candidates.select(F.col("request_id").alias("hit_request_id"))
    return requests.join(hit, F.col("request_id") == F.col("hit_request_id"), "left_anti").select(
        "request_id",
        "batch_id",
        unmatched_message(F.col("key_text"), F.col("date_text")).alias("message"),
    )


def missed_requests(requests: DataFrame, usable: DataFrame, patient: DataFrame, days: int = DAY_TOLERANCE) -> DataFrame:
    """Why each request that matches nothing does so, and the patient's nearest usable draw.

    ``usable`` has the detail rows a pull may match, with the ``kind`` of
    request they serve.  They are first counted per patient and draw day; the
    days are then merged with the requested ones, so every request sees the
    last day before it and the first after it without being paired with all.
    """
    key = ["kind", "pnumber"]
    drawn = usable.where("date_drawn is not null").groupBy(*key, F.to_date("date_drawn").alias("day")).agg(
        F.count_distinct("specimen_id").alias("specimens")
    )
    wanted = requests.where("request_date is not null").select(*key, F.col("request_date").alias("day")).distinct()
    days_of = drawn.withColumn("draw", F.struct("day", "specimens")).select(*key, "day", "draw").unionByName(
        wanted.withColumn("draw", F.lit(None)), allowMissingColumns=True
    )
    in_time = Window.partitionBy(*key).orderBy("day")
    seen = days_of.select(
        *key, "day", F.col("draw").isNull().alias("asked"),
        F.last("draw", ignorenulls=True).over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("earlier"),
        F.first("draw", ignorenulls=True).over(in_time.rangeBetween(Window.currentRow, Window.unboundedFollowing)).alias("later"),
    ).where("asked")
    back, ahead = F.datediff("earlier.day", "day"), F.datediff("later.day", "day")
    nearest = F.when(F.col("later").isNull() | (-back <= ahead), F.col("earlier")).otherwise(F.col("later"))
    seen = seen.withColumn("nearest", nearest).select(
        *(F.col(c).alias(f"_{c}") for c in (*key, "day")),
        F.datediff("nearest.day", "day").alias("day_offset"), F.col("nearest.specimens").alias("specimens"),
    )
    known = patient.select(F.col("pnumber").alias("_known")).distinct()
    rows = requests.join(
        seen, (F.col("kind") == F.col("_kind")) & (F.col("pnumber") == F.col("_pnumber")) & (F.col("request_date") == F.col("_day")), "left"
    ).join(known, F.col("pnumber") == F.col("_known"), "left")
    reason = (
        F.when(F.col("request_date").isNull(), "bad_date")
        .when(F.col("_known").isNull(), "unknown_patient")
        .when(F.col("day_offset").isNull(), "no_usable_specimen")
        .otherwise("other_date")
    )
    missed = rows.where(F.col("day_offset").isNull() | (F.abs("day_offset") > days))
    return missed.select("request_id", "kind", "pnumber", reason.alias("reason"), "day_offset", "specimens")


def quota_fill(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Asked for, available and picked per request, exposing shortfalls.

    ``picked`` follows the quota rule of :func:`quota_picks` from the
    candidate count alone, so no ranking is needed.
    """
    available = candidates.groupBy(F.col("request_id").alias("c_request_id")).agg(
        F.count(F.lit(1)).alias("candidates")
    )
    rows = requests.select("request_id", "quota").join(
        available, F.col("request_id") == F.col("c_request_id"), "left"
    )
    cands = F.coalesce(F.col("candidates"), F.lit(0).cast("long"))
    quota = F.col("quota").cast("long")
    got = F.when(quota.isNull(), cands).otherwise(F.greatest(F.least(cands, quota), F.lit(0).cast("long")))
    short = F.when(quota.isNotNull() & (quota > cands), quota - got).otherwise(F.lit(0).cast("long"))
    return rows.select(
        "request_id",
        "quota",
        cands.alias("candidates"),
        got.alias("picked"),
        short.alias("shortfall"),
    )


def shared_picks(picks: DataFrame) -> DataFrame:
    """Picks of specimens that more than one request picked.

    Requests are independent, so one tube can be promised twice; this lists
    each such (specimen, request) once, with the number of requests.  The
    distinct count is a two-phase aggregate, so a much-picked specimen does
    not gather its requests in one task.
    """
    per_specimen = picks.groupBy(F.col("specimen_id").alias("shared_id")).agg(
        F.count_distinct("request_id").alias("requests")
    ).where(F.col("requests") > 1)
    return (
        picks.select("specimen_id", "inventory_id", "request_id")
        .distinct()
        .join(per_specimen, F.col("specimen_id") == F.col("shared_id"))
        .select("specimen_id", "inventory_id", "request_id", "requests")
    )
