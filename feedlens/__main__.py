"""Run a job from the command line, for example under spark-submit or a scheduler.

    python -m feedlens list
    python -m feedlens run ab_test_report /data/logs --param experiment_id=4102 --show 20
    spark-submit --py-files feedlens.zip feedlens/__main__.py run feed_daily_report s3a://bucket/logs \
        --param as_of="2026-03-08 11:00:00"
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from feedlens.plans import alerts, dashboards, experiment_checks, experiments, feed_reports, ingest, product_reports, streams

MODULES = [feed_reports, product_reports, experiments, experiment_checks, alerts, dashboards, ingest, streams]


def jobs() -> dict:
    """Every public job: functions of (spark, data_dir, ...) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], help="key=value, value as JSON when it parses")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="also write the result as parquet here")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from feedlens.session import build_session

    spark = build_session(app_name=f"feedlens-{args.job}")
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
