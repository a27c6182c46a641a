"""Run one job and write its result as the newest version of an output table.

    python -m funnelcast funnel.funnel_report --data /data/feeds --out /data/out/funnel_report \\
        --conf spark.funnelcast.asOf=2023-04-01 --conf spark.checkpoint.dir=hdfs:///checkpoints

The job is named ``<module>.<function>`` after its place in ``funnelcast.plans`` (``funnel``,
``audits``, ``analytics``, ``upserts``, ``streams``). Each run writes a new version folder under
``--out``; readers take the newest complete version, so a rerun replaces the previous result
without deleting it, and a failed run leaves the previous one in place.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session
from .sources.store import VersionedTable

PLAN_MODULES = ("funnel", "audits", "analytics", "upserts", "streams")


def resolve(name: str):
    module, _, func = name.partition(".")
    if module not in PLAN_MODULES or not func:
        raise SystemExit(f"job must be <module>.<function> with module in {PLAN_MODULES}")
    fn = getattr(importlib.import_module(f"funnelcast.plans.{module}"), func, None)
    if fn is None or func.startswith("_"):
        raise SystemExit(f"no job {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m funnelcast", description=__doc__.split("\n\n")[0])
    p.add_argument("job")
    p.add_argument("--data", required=True, help="folder holding the feeds")
    p.add_argument("--out", required=True, help="output table folder (versions are added)")
    p.add_argument("--master", default=None)
    p.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = p.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    job = resolve(args.job)
    from pyspark.sql import SparkSession

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, **conf)
    version = VersionedTable(spark, args.out).write(job(spark, args.data))
    print(f"{args.job}: wrote version {version} to {args.out}")
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
