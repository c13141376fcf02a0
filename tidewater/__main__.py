"""Run one job from the command line.

    python -m tidewater JOB FOLDER [--show N] [--out PATH] [--work DIR]

FOLDER holds the tables as <name>.parquet.  The result is printed (first N
rows) or written as Parquet to PATH.  ``python -m tidewater --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import sys


def jobs() -> dict:
    from tidewater.plans import (collection_jobs, commit_jobs, keyed_jobs, pipelines, rating_jobs,
                                 record_jobs, sample_jobs, stream_jobs, topic_jobs)
    found = {}
    for mod in (topic_jobs, record_jobs, commit_jobs, keyed_jobs, collection_jobs,
                rating_jobs, sample_jobs, stream_jobs, pipelines):
        for name in mod.__all__:
            found[name.removesuffix("_job")] = getattr(mod, name)
    return found


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", nargs="?")
    ap.add_argument("folder", nargs="?")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--out")
    ap.add_argument("--work", help="shared work folder (spark.checkpoint.dir)")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.folder:
        ap.error("give a job name (see --list) and the folder of tables")
    from tidewater.session import local_session
    spark = local_session()
    if args.work:
        spark.conf.set("spark.checkpoint.dir", args.work)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
