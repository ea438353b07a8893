"""Run one job from the command line.

    python -m civiq --list
    python -m civiq rate_per_thousand /data/raw --show 20
    python -m civiq star_schema_build /data/raw --output /data/out/star_counts
    python -m civiq raw_files_to_store /data/lists --enrollment-csv /data/csv --grievance-json /data/json \\
        --store /data/tables

With ``--output`` the result is written as Parquet (or CSV with ``--format csv``); otherwise
the first rows are shown. ``--checkpoint-dir`` is used only when the session names none.
"""

from __future__ import annotations

import argparse
import inspect

from civiq.plans import jobs
from civiq.session import build_session
from civiq.sources.csv import write_csv


def job_names() -> list[str]:
    """Every job of ``civiq.plans.jobs`` taking (spark, folder)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m civiq", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="write the result to this path")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--store", help="folder of the stored tables, for jobs that store some")
    parser.add_argument("--enrollment-csv", help="folder of enrollment CSV files, for raw_files_to_store")
    parser.add_argument("--grievance-json", help="folder of grievance JSON files, for raw_files_to_store")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder if the session has none")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and the folder of raw tables")
    job = getattr(jobs, args.job)
    options = {name: value for name in ("store", "enrollment_csv", "grievance_json")
               if (value := getattr(args, name)) is not None}
    known = inspect.signature(job).parameters
    if unknown := options.keys() - known.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    needed = {n for n, p in known.items() if p.default is p.empty} - {"spark", "folder"}
    if missing := needed - options.keys():
        parser.error(f"{args.job} needs {', '.join(sorted(missing))}")
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir() \
            and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.folder, **options)
    if args.output and args.format == "csv":
        write_csv(result, args.output)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
