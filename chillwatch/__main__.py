"""Run one job from the command line (``spark-submit -m chillwatch`` or ``python -m chillwatch``).

    python -m chillwatch reroute_recommendations /data/coldchain --out /data/out/reroute
    python -m chillwatch alert_digest /data/coldchain --show 5
    python -m chillwatch --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chillwatch.plans import alerts, ingest, quality, rate, streams, summary, transit

_MODULES = (transit, rate, quality, summary, ingest, alerts, streams)


def jobs() -> dict:
    """Every job of the plan modules, by name: functions taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chillwatch", description="Run a cold-chain analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    from chillwatch.session import build_session
    spark = build_session(app_name=f"chillwatch-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
