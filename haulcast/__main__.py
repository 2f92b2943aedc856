"""Run one job over a folder of tables: ``python -m haulcast <job> <folder> [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from haulcast import jobs
from haulcast.session import cluster_session


def available_jobs() -> dict[str, object]:
    return {name[: -len("_job")]: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.endswith("_job")}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="haulcast", description="Run one haulcast job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding daily_log, entries, plans and model_runs as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = cluster_session()
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
