"""Run one job: ``python -m docket <job> <tables_dir> <out_dir>``.

The job's result is written to ``<out_dir>`` as Parquet; files the job
itself leaves behind go under the session's shared folder. Works the same
under ``spark-submit`` (the session then comes from the submit settings).
"""

from __future__ import annotations

import argparse

from docket.jobs import JOBS
from docket.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="docket", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("out_dir", help="where to write the job's result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    spark = build_session(f"docket-{args.job}", master=args.master)
    JOBS[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.out_dir)


if __name__ == "__main__":
    main()
