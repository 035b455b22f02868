"""Run one job from the command line.

    python -m marquee <job> <folder of landed tables> [--show N] [--output PATH]

The result is shown (first N rows) or written as Parquet to PATH. Session settings come from
``spark-submit`` / ``--conf`` as usual; ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import blocks, jobs
from marquee.session import build_session

_HELPERS = {"landed_catalog", "cleaned_catalog", "serving_target", "message_log", "movies_total_ratings_with_restarts"}


def available_jobs() -> dict:
    """Public functions of ``marquee.plans.jobs`` and ``marquee.plans.blocks`` that take
    (spark, source_dir)."""
    found = {}
    for module in (blocks, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in _HELPERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="marquee", description="Movie-catalogue analytics jobs on Spark")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding the landed tables (<name>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    args = parser.parse_args(argv)

    spark = build_session(f"marquee-{args.job}")
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
