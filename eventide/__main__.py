"""Command line: ``python -m eventide JOB --tables DIR --out DIR``.

Runs one of the publishing jobs (see ``eventide.plans.publish.JOBS``) on a
folder of input tables and writes its outputs under ``--out``.  The session
takes its master and settings from ``spark-submit`` / the environment; the
checkpoint folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from eventide.plans.publish import JOBS
from eventide.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder the job writes its outputs to")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"eventide-{args.job}")
    try:
        JOBS[args.job](spark, args.tables, args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
