"""Run one job from the command line and write its result.

    python -m clearwing <job> <tables_folder> <output_path> [--format parquet|json|csv] [--master local[8]]

``<job>`` is any function of ``clearwing.jobs`` that takes (spark, tables_folder).
"""

from __future__ import annotations

import argparse
import inspect

from clearwing import jobs
from clearwing.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clearwing", description="Run a card-payment job on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the delivered tables as Parquet")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"clearwing-{args.job}", master=args.master, driver_memory=None)
    result = getattr(jobs, args.job)(spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
