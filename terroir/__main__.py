"""Run one job from the command line.

    python -m terroir best_varieties /data/wine_tables --show 20
    python -m terroir full_refresh /data/wine_tables --master local[8]
    python -m terroir price_by_points /data/wine_tables --out /data/reports/price_by_points

The job's result is shown (``--show``) or written as Parquet (``--out``).
Without ``--master`` the session takes its master from the environment, as
under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from terroir import jobs
from terroir.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if not name.startswith("_")
        and inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m terroir", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
