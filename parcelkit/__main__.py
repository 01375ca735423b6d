"""Run one job from the command line.

    python -m parcelkit weekly_refresh /data/in --master local[8] --show 20

The job's result is shown (or counted with --count); published outputs go
under the session's output root as usual.
"""

from __future__ import annotations

import argparse

from parcelkit.plans import charts, history, loads, maps, pages, quality, streams, valuation, weekly
from parcelkit.session import build_session

MODULES = (charts, history, loads, maps, pages, quality, streams, valuation, weekly)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.isupper():
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. tax_year_assessment_bins")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--master", default=None, help="Spark master; omit when the launcher sets it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--count", action="store_true", help="print the row count instead of rows")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.count:
        print(result.count())
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
