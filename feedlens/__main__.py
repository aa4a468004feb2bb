"""Command line.

Run a job over a folder of tables::

    python -m feedlens run archive_top_mentions /data/tables [--output out/] [--show 20]

Capture a landing folder of JSON-lines feed files continuously, keeping the
original lines of statuses that match the tracked terms::

    python -m feedlens capture --feed '/landing/feed/*/part-*' \\
        --terms /data/tables/track_terms.parquet --archive /archive/tracked \\
        --checkpoint /checkpoints/tracked [--interval 2] [--once]
"""

from __future__ import annotations

import argparse
import sys

from feedlens.session import build_session


def _run(args) -> None:
    from feedlens.plans.catalog import JOBS
    spark = build_session(app_name=f"feedlens-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.root)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _capture(args) -> None:
    from feedlens.operators.tracking import normalized_terms
    from feedlens.sources.json_archive import feed_file_lines
    from feedlens.streaming import jobs
    spark = build_session(app_name="feedlens-capture", master=args.master)
    lines = feed_file_lines(spark, args.feed, stream=True)
    terms = normalized_terms(spark.read.parquet(args.terms))
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.interval} seconds"}
    query = jobs.capture_tracked_lines(lines, terms, args.archive, args.checkpoint, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.set_defaults(func=_run)
    cap = sub.add_parser("capture", help="capture tracked statuses from feed files")
    cap.add_argument("--feed", required=True, help="glob of feed part files")
    cap.add_argument("--terms", required=True, help="parquet table of tracked terms")
    cap.add_argument("--archive", required=True)
    cap.add_argument("--checkpoint", required=True)
    cap.add_argument("--interval", type=float, default=2.0, help="micro-batch seconds")
    cap.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    cap.set_defaults(func=_capture)
    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
