"""Request pulls: match patient-and-date requests to stored specimens.

Serum mode lists every matching stored serum specimen of study KDCS drawn
within five days of each request; plasma mode picks at most the requested
count of ``Plasma`` specimens per request.  Each mode yields three results
that all carry ``request_id``: the pick list, counts per request and type,
and the requests that matched nothing.

All requests meet the specimens in one join, whatever their number, and the
candidates are computed once and shared by the three results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.operators import matching
from vialtrack.operators.allocation import allocate
from vialtrack.operators.filters import DEFAULT_STUDY, PLASMA_TYPES, SERUM_TYPES
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import remove_own_folder, write_report_csv
from vialtrack.sources.requests import parse_requests, read_request_csv
from vialtrack.sources.tables import Inventory, load_inventory

MODES = {"serum": SERUM_TYPES, "plasma": PLASMA_TYPES}


@dataclass
class PullResult:
    requests: DataFrame
    candidates: DataFrame
    picks: DataFrame
    counts: DataFrame
    unmatched: DataFrame


def pull(
    inv: Inventory,
    mode: str,
    requests: DataFrame | None = None,
    study: str = DEFAULT_STUDY,
    days: int = matching.DAY_TOLERANCE,
    staging: str | None = None,
) -> PullResult:
    """Plan a pull for ``mode`` ('serum' or 'plasma').

    ``requests`` are parsed requests (``parse_requests``); by default the
    snapshot's ``request_line`` rows of that kind.  Serum ignores quotas;
    plasma keeps at most ``quota`` picks per request.

    With ``staging`` the candidates are written there once, so the pick
    list, counts and misses share them instead of each repeating the joins.
    A plasma count that is not a whole number fails the pull here, whichever
    line it is on and whether or not that line could match anything.
    """
    if mode not in MODES:
        raise ValueError(f"unknown pull mode {mode!r}")
    reqs = requests if requests is not None else parse_requests(inv.request_line, (mode,))
    if mode == "plasma":
        # Reads every count once: a join would skip the lines it has no use for.
        reqs.agg(F.max("quota")).collect()
    cands = matching.pull_candidates(inv, reqs, MODES[mode], study=study, days=days)
    if staging is not None:
        cands.write.mode("errorifexists").parquet(f"{staging}/candidates")
        cands = inv.spark.read.parquet(f"{staging}/candidates")
    picks = matching.quota_picks(cands) if mode == "plasma" else matching.pick_list(cands)
    return PullResult(
        requests=reqs,
        candidates=cands,
        picks=picks,
        counts=matching.type_counts(cands),
        unmatched=matching.unmatched(reqs, cands),
    )


def write_pull_reports(result: PullResult, out_dir: str) -> dict:
    """Write pick list, type counts and misses as three CSV datasets.

    ``result`` should come from ``pull(..., staging=...)`` so the three
    reports share one written set of candidates."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("picks", "type_counts", "unmatched")}
    order = ["request_id", "specimen_id", "label"]
    write_report_csv(result.picks, paths["picks"], order)
    write_report_csv(result.counts, paths["type_counts"], ["request_id", "specimen_type"])
    write_report_csv(result.unmatched, paths["unmatched"], ["request_id"])
    return paths


def run_pull(inv: Inventory, mode: str, out_dir: str, requests: DataFrame | None = None) -> dict:
    """Run a pull and write its reports below ``out_dir``; returns their paths."""
    staging = f"{out_dir.rstrip('/')}/_staging/{new_run_id()}"
    paths = write_pull_reports(pull(inv, mode, requests, staging=staging), out_dir)
    remove_own_folder(inv.spark, staging)
    return paths


def run_csv_pull(inv: Inventory, csv_path: str, mode: str, out_dir: str, batch_id: int) -> dict:
    """Read an uploaded request CSV, run the pull and write its reports."""
    lines = read_request_csv(inv.spark, csv_path, mode, batch_id)
    return run_pull(inv, mode, out_dir, parse_requests(lines, (mode,)))


def _candidates(cands: DataFrame) -> DataFrame:
    return cands.select(*matching.CANDIDATE_COLUMNS)


def _pull(spark: SparkSession, source: str, mode: str) -> PullResult:
    return pull(load_inventory(spark, source), mode)


def _reported_picks(spark: SparkSession, source: str, mode: str) -> DataFrame:
    """Write the pull's three reports to a fresh folder and return its pick list."""
    out_dir = work_path(spark, "pulls", mode, new_run_id())
    result = pull(load_inventory(spark, source), mode, staging=f"{out_dir}/_candidates")
    write_pull_reports(result, out_dir)
    return result.picks


def serum_candidates(spark: SparkSession, source: str) -> DataFrame:
    return _candidates(_pull(spark, source, "serum").candidates)


def serum_pick_list(spark: SparkSession, source: str) -> DataFrame:
    """Run the serum pull with its reports; return the pick list."""
    return _reported_picks(spark, source, "serum")


def serum_type_counts(spark: SparkSession, source: str) -> DataFrame:
    return _pull(spark, source, "serum").counts


def serum_unmatched_requests(spark: SparkSession, source: str) -> DataFrame:
    return _pull(spark, source, "serum").unmatched


def plasma_candidates(spark: SparkSession, source: str) -> DataFrame:
    return _candidates(_pull(spark, source, "plasma").candidates)


def plasma_pick_list(spark: SparkSession, source: str) -> DataFrame:
    """Run the plasma pull with its reports; return the pick list."""
    return _reported_picks(spark, source, "plasma")


def plasma_type_counts(spark: SparkSession, source: str) -> DataFrame:
    return _pull(spark, source, "plasma").counts


def plasma_unmatched_requests(spark: SparkSession, source: str) -> DataFrame:
    return _pull(spark, source, "plasma").unmatched


def plasma_quota_fill(spark: SparkSession, source: str) -> DataFrame:
    result = _pull(spark, source, "plasma")
    return matching.quota_fill(result.requests, result.candidates)


def plasma_shared_picks(spark: SparkSession, source: str) -> DataFrame:
    """Specimens the plasma pull picked for more than one request."""
    return matching.shared_picks(_pull(spark, source, "plasma").picks)


def plasma_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Specimens shared out among all plasma requests in file order, none to two of them."""
    result = pull(load_inventory(spark, source), "plasma", staging=work_path(spark, "allocations", new_run_id()))
    return allocate(result.requests, result.candidates)


def missed_request_review(spark: SparkSession, source: str) -> DataFrame:
    """Why each serum or plasma request found no specimen."""
    inv = load_inventory(spark, source)
    requests = parse_requests(inv.request_line)
    subject = matching.requested_subjects(inv, requests, DEFAULT_STUDY)
    usable = matching.eligible_details(inv, SERUM_TYPES + PLASMA_TYPES, subject=subject)
    kind = F.when(F.col("specimen_type").isin(*PLASMA_TYPES), "plasma").otherwise("serum")
    return matching.missed_requests(requests, usable.withColumn("kind", kind), inv.patient)


def request_date_band_matches(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return matching.date_band_matches(inv, parse_requests(inv.request_line))
