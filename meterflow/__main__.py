"""Run one job over a data folder and write its result.

    python -m meterflow <job> <data_dir> <out_dir> [--format parquet|json|csv] [--master local[*]]
    python -m meterflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from meterflow import jobs


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", nargs="?", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: as configured by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in found:
        parser.print_help()
        return 2
    from meterflow.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    result = found[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
