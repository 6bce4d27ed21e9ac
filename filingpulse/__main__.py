"""Run a job from the command line.

    python -m filingpulse list
    python -m filingpulse run history_baseline_from_landed /data/tables --out /data/out/baseline
    python -m filingpulse run top_companies /data/tables --show 10
    python -m filingpulse start-stores /data/tables/access_log.parquet --stores /data/stores
    python -m filingpulse daily 'hdfs:///logs/2017/Qtr1/log20170112.zip' --kind zip --stores /data/stores \
        --load-name 20170112
    python -m filingpulse live counters /data/topic --folder /data/live/counters
    python -m filingpulse live monitor /data/topic --folder /data/live/monitor --baseline /data/stores/baseline
    python -m filingpulse live replay /data/incoming --folder /data/live/replay

``live`` jobs run until they are stopped. Started again on the same folder,
they go on where they stopped. With ``--out`` the job's result is written as Parquet (replacing that path);
with ``--show`` the first rows are printed. The session comes from
``spark-submit``/the environment; ``--local N`` starts a local session with N
cores instead.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filingpulse.plans import archives, daily, dashboard, history, insight, lines, live
from filingpulse.session import local_session, run_folder
from filingpulse.sources import tables, text
from filingpulse.sources.topic import read_topic_stream
from filingpulse.streaming import compare, counters, replay
from filingpulse.streaming import jobs as stream_jobs
from filingpulse.streaming.common import CATCH_UP_TRIGGER, LIVE_TRIGGER, run_all_to_end

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job that takes ``(spark, tables_dir)``, by name."""
    found: dict[str, Job] = {}
    for module in (history, lines, archives, daily, live, dashboard, insight, stream_jobs):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def store_paths(folder: str) -> daily.Stores:
    """The long-lived stores below one folder."""
    root = folder.rstrip("/")
    return daily.Stores(f"{root}/visits", f"{root}/daily", f"{root}/rejected", f"{root}/baseline")


def run_live_job(
    spark: SparkSession, job: str, source: str, folder: str, baseline: str | None, catch_up: bool
) -> None:
    """Start a live job on its folder and wait until it is stopped or fails, or has caught up."""
    trigger = CATCH_UP_TRIGGER if catch_up else LIVE_TRIGGER
    if job == "replay":
        queries = [replay.start_replay(text.stream_logs(spark, source), folder, trigger=trigger)]
    elif job == "monitor":
        queries = compare.start_live_monitor(read_topic_stream(spark, path=source), baseline, folder, trigger)
    else:
        queries = counters.start_live_counters(read_topic_stream(spark, path=source), folder, trigger)
    if catch_up:
        run_all_to_end(queries, trigger)
    else:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m filingpulse", description="Run filingpulse jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet, replacing the path")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--local", type=int, default=0, help="start a local session with this many cores")
    begin = sub.add_parser("start-stores", help="land a visit history into new long-lived stores")
    begin.add_argument("history", help="a visit table (Parquet)")
    begin.add_argument("--stores", required=True, help="folder of the stores")
    begin.add_argument("--local", type=int, default=0)
    load = sub.add_parser("daily", help="land one load of daily files and refresh the baseline")
    load.add_argument("source", help="a lines table, a glob of text files, or a glob of zip archives")
    load.add_argument("--kind", choices=["table", "text", "zip"], default="text")
    load.add_argument("--stores", required=True, help="folder of the stores")
    load.add_argument("--load-name", required=True, help="name of this load, for its quarantine folder")
    load.add_argument("--local", type=int, default=0)
    live_job = sub.add_parser("live", help="run a live job until it is stopped")
    live_job.add_argument("job", choices=["counters", "monitor", "replay"])
    live_job.add_argument("source", help="the topic's file form, or for replay the folder that daily files arrive in")
    live_job.add_argument("--folder", required=True, help="where the job keeps its results and progress")
    live_job.add_argument("--baseline", help="the stored baseline table, for monitor")
    live_job.add_argument("--catch-up", action="store_true", help="stop when nothing new is left")
    live_job.add_argument("--local", type=int, default=0)
    args = parser.parse_args(argv)
    if args.command == "live" and args.job == "monitor" and not args.baseline:
        parser.error("monitor needs --baseline")

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = local_session(cores=args.local) if args.local else SparkSession.builder.getOrCreate()
    if args.command in ("start-stores", "daily"):
        stores = store_paths(args.stores)
        if args.command == "start-stores":
            daily.start_stores(tables.read_visits(spark, args.history), stores)
            return 0
        staging = run_folder(spark, f"load-{args.load_name}")
        lines_df = daily.load_lines(spark, args.source, args.kind, staging)
        daily.load_and_refresh(spark, lines_df, stores, args.load_name, staging).show(5, truncate=False)
        return 0
    if args.command == "live":
        run_live_job(spark, args.job, args.source, args.folder, args.baseline, args.catch_up)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
