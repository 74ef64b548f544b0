"""Run one job against a folder of tables and store its result.

    python -m mixtape <job> <tables_dir> <out_path> [--format parquet] [--master local[8]]
    python -m mixtape --list

Under `spark-submit` the master and settings come from the submission;
`--master` serves plain `python` runs. Set `spark.checkpoint.dir` to a shared
folder for jobs that keep state (`--checkpoint-dir`).
"""

from __future__ import annotations

import argparse

from mixtape.plans.catalog import JOBS
from mixtape.session import build_session
from mixtape.sources.sinks import write_result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mixtape", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_path", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master for runs outside spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and state")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.out_path):
        parser.error("job, tables_dir and out_path are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(f"mixtape-{args.job}", master=args.master, conf=conf)
    write_result(JOBS[args.job](spark, args.tables_dir), args.out_path, args.format)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
