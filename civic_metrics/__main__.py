"""Run one job from the command line.

    python -m civic_metrics kpi_days_to_first_inspection /data/extract --as-of 2016-06-30
    python -m civic_metrics publish_measures /data/extract --output-dir /data/published

The job's result is shown (``--show`` rows) or, with ``--save``, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from civic_metrics import jobs
from civic_metrics.reporting import AS_OF_CONF, START_CONF
from civic_metrics.session import OUTPUT_DIR_CONF, build_session


def job_names() -> list[str]:
    job_modules = {"civic_metrics.jobs", "civic_metrics.streaming.jobs"}
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ in job_modules
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civic_metrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder with one Parquet table per source")
    parser.add_argument("--start", help="first reporting day, yyyy-MM-dd")
    parser.add_argument("--as-of", help="reporting date, yyyy-MM-dd")
    parser.add_argument("--output-dir", help="root folder for written tables and exports")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--save", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    conf = {}
    if args.start:
        conf[START_CONF] = args.start
    if args.as_of:
        conf[AS_OF_CONF] = args.as_of
    if args.output_dir:
        conf[OUTPUT_DIR_CONF] = args.output_dir
    spark = build_session(f"civic_metrics {args.job}", master=args.master, conf=conf)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
