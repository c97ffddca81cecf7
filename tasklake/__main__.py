"""Run one job from the command line and write its result.

    python -m tasklake JOB FOLDER [--out ROOT] [--report-only] [--master URL]

``FOLDER`` holds the tables as ``<name>.parquet``.  The result is written as
Parquet to a new folder under the output root (``--out``, else the session's
``spark.tasklake.outputDir`` or checkpoint folder), whose path is printed.
The migration jobs fail when rows block the next constraints, unless
``--report-only`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tasklake.plans import jobs, upkeep_jobs
from tasklake.session import OUTPUT_DIR_CONF, build_session, new_location
from tasklake.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    out = {}
    for module in (jobs, upkeep_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tasklake")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder")
    parser.add_argument("--out", default=None)
    parser.add_argument("--report-only", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    extra = {OUTPUT_DIR_CONF: args.out} if args.out else {}
    spark = build_session(args.master, app_name=f"tasklake-{args.job}", extra=extra)
    fn = registry[args.job]
    kwargs = {"strict": False} if args.report_only and "strict" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    target = new_location(spark, f"{args.job}-result")
    result.write.parquet(target)
    print(target)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
