"""Command line: run one job against an inventory snapshot.

    python -m vialtrack export SOURCE [--table NAME] [--recreate]
    python -m vialtrack pull SOURCE serum|plasma [--file CSV --batch N] --out DIR
    python -m vialtrack cohort SOURCE [--file LIST --batch N] --out DIR
    python -m vialtrack delete SOURCE [--file LIST --batch N] --deletes DIR
    python -m vialtrack validate SOURCE --out DIR
    python -m vialtrack snapshot SOURCE --out DIR

SOURCE is a folder of ``<table>.parquet`` datasets.  With ``--deletes`` each
job sees the inventory after the deletes committed below that folder, and
``snapshot`` writes it out as a new source.  ``--file`` names an uploaded
request file, numbered by ``--batch``; without it a job takes the lines of the
snapshot.  The Spark session comes from ``spark-submit`` (or a local default).
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from vialtrack.plans import cascade_delete, cohort_pull, export, request_files, request_pull, snapshot
from vialtrack.session import configure, checkpoint_dir
from vialtrack.sources.requests import read_key_file


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="vialtrack")
    sub = parser.add_subparsers(dest="job", required=True)
    jobs = {
        "export": "rebuild the export table",
        "pull": "match request lines to stored specimens",
        "cohort": "one specimen per visit for each cohort file",
        "delete": "cascade delete of listed specimens",
        "validate": "write request lines a job cannot use to a quarantine dataset",
        "snapshot": "copy every source table, schema-checked",
    }
    parsers = {name: sub.add_parser(name, help=text) for name, text in jobs.items()}
    for name, p in parsers.items():
        p.add_argument("source")
        p.add_argument("--deletes", required=name == "delete", help="folder of committed deletes")
        if name not in ("export", "delete"):
            p.add_argument("--out", required=True)
        if name in ("pull", "cohort", "delete"):
            p.add_argument("--file", help="uploaded request file; default: the snapshot's request lines")
            p.add_argument("--batch", type=int, help="number of the uploaded file, 0 to 32767")
    parsers["export"].add_argument("--table", default=export.EXPORT_TABLE)
    parsers["export"].add_argument("--root", help="folder holding the table's versions")
    parsers["export"].add_argument("--recreate", action="store_true", help="drop the table definition first")
    parsers["pull"].add_argument("mode", choices=sorted(request_pull.MODES))
    parsers["delete"].add_argument("--merge-on-read", action="store_true",
                                   help="keep only the removed keys instead of rewriting the five tables")
    args = parser.parse_args(argv)
    if getattr(args, "file", None) and (args.batch is None or not 0 <= args.batch < 1 << 15):
        parser.error("--file needs --batch, 0 to 32767")

    spark = configure(SparkSession.builder.appName(f"vialtrack-{args.job}").getOrCreate())
    checkpoint_dir(spark)
    inv = cascade_delete.current_inventory(spark, args.source, args.deletes)
    if args.job in ("cohort", "delete") and args.file:
        inv = inv.replace(request_line=read_key_file(spark, args.file, args.job, args.batch))
    if args.job == "export":
        print(json.dumps(export.refresh_export(inv, args.table, args.root, args.recreate)))
    elif args.job == "pull" and args.file:
        print(json.dumps(request_pull.run_csv_pull(inv, args.file, args.mode, args.out, args.batch)))
    elif args.job == "pull":
        print(json.dumps(request_pull.run_pull(inv, args.mode, args.out)))
    elif args.job == "cohort":
        cohort_pull.write_cohort_pick_list(inv, args.out)
        print(args.out)
    elif args.job == "delete":
        result = cascade_delete.run_cascade_delete(inv, args.deletes, rewrite=not args.merge_on_read)
        print(json.dumps({"snapshot": result["snapshot"],
                          "audit": {r["step"]: r["rows"] for r in result["audit"].collect()}}))
    elif args.job == "validate":
        rejected = request_files.quarantine_requests(inv, args.out)
        print(json.dumps({"quarantine": args.out, "rejected": rejected.count()}))
    elif args.job == "snapshot":
        print(json.dumps(snapshot.write_snapshot(inv, args.out)))


if __name__ == "__main__":
    main()
