"""Run one job by name and write its result.

    python -m cinetab list
    python -m cinetab run genre_runtime_stats --data /data/catalogue --out /out/genre_stats

``--data`` is the folder holding the tables (``<name>.parquet``). The result
is written with Spark's writer (Parquet by default) as a new version under
``--out``, whose folder is printed; earlier versions stay. Master, memory and cluster settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from cinetab import jobs
from cinetab.session import build_session, work_removed_after
from cinetab.sources.versions import replace_table


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinetab", description="Catalogue analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder; every run adds a version")
    run.add_argument("--work", help="folder of the tables or progress that the job keeps; a rerun goes on from there")
    run.add_argument("--format", default="parquet", help="Spark output format, e.g. parquet or json")
    run.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    spark = build_session(f"cinetab-{args.job}", master=args.master)
    job = getattr(jobs, args.job)
    if args.work and "work" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no progress or tables of its own")
    with work_removed_after(spark):
        result = job(spark, args.data, work=args.work) if args.work else job(spark, args.data)
        print(replace_table(result, args.out, args.format))


if __name__ == "__main__":
    main()
