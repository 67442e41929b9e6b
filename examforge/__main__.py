"""Run one job from the command line.

    python -m examforge JOB ROOT [--save PATH] [--show N] [--checkpoint-dir DIR]
    spark-submit --py-files examforge.zip examforge/__main__.py JOB ROOT ...

JOB is a job name from ``examforge.plans`` (for example ``accuracy_report`` or
``apply_solver_replies``), ROOT the folder of tables. ``--save`` writes the
job's result as Parquet to a new folder; ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import sys

from examforge.plans import bank, documents, loading, reports, solver, streams
from examforge.session import build_session

MODULES = (reports, bank, documents, loading, solver, streams)
NEEDS_SERVICE = {"solve_pending_questions", "drain_backlog", "convert_uploads"}


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="examforge", description="Run one exam-bank job.")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the tables (<root>/<name>.parquet)")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--checkpoint-dir", help="shared folder for job outputs, if the session has none")
    args = parser.parse_args(argv)
    if args.job in NEEDS_SERVICE:
        parser.error(f"{args.job} needs a model client or converter; call it from Python")
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job}")
    spark = build_session(app_name=f"examforge-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.root)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
