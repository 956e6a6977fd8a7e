"""Run one job over a folder of tables: ``python -m stratus JOB FOLDER [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from stratus.jobs import JOBS
from stratus.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
