"""Command-line launcher for the batch and stream jobs.

    python -m sluice.cli department-roster --input logs/ --output roster/
    python -m sluice.cli store-profit-stream-totals --input-subscription topic/ \\
        --output-topic out/ --table totals/ --checkpoint cp/

Stream jobs run until stopped; ``--available-now`` processes what is there
and exits, which suits scheduled runs.  Topics are Parquet folders unless
``--topic-format kafka`` is given (with ``--topic-option key=value``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sluice.plans import batch_jobs
from sluice.plans.sales_reports import DEFAULT_CITIES
from sluice.session import build_session
from sluice.sources.files import ANY_AGE
from sluice.sources.messages import Topic
from sluice.streaming import jobs
from sluice.streaming.archive import archive_topic
from sluice.streaming.sinks import UpsertTable


def _topic(args: argparse.Namespace, location: str) -> Topic:
    options = dict(item.split("=", 1) for item in args.topic_option)
    return Topic(location, args.topic_format, options)


def _trigger(args: argparse.Namespace, default: str) -> dict:
    if args.available_now:
        return {"availableNow": True}
    return {"processingTime": args.interval or default}


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _batch_common(p: argparse.ArgumentParser) -> None:
    p.add_argument("--input", required=True, help="attendance text files (file, folder or glob)")
    p.add_argument("--input-format", default="text", choices=["text", "parquet"])
    p.add_argument("--quarantine", help="folder for bad lines")
    p.add_argument("--overwrite", action="store_true")


def _stream_common(p: argparse.ArgumentParser, source: str = "--input-subscription") -> None:
    p.add_argument(source, required=True, dest="source")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--interval", help="processing-time trigger, e.g. '60 seconds'")
    p.add_argument("--max-files-per-trigger", type=int)


def _window_options(p: argparse.ArgumentParser) -> None:
    p.add_argument("--cities", default=",".join(DEFAULT_CITIES), help="store cities to keep, comma-separated")
    p.add_argument("--window", type=int, default=30, help="window length in seconds")
    p.add_argument("--slide", type=int, default=10, help="seconds between window starts")


def _windows(args: argparse.Namespace) -> dict:
    return {"cities": args.cities.split(","), "size": args.window, "slide": args.slide}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="sluice", description=__doc__.split("\n\n")[0])
    top.add_argument("--master", help="Spark master URL (default: from the environment)")
    top.add_argument("--topic-format", default="parquet")
    top.add_argument("--topic-option", action="append", default=[])
    sub = top.add_subparsers(dest="job", required=True)

    for name in ("department-roster", "department-roster-udtf", "filtered-export", "column-export"):
        p = sub.add_parser(name)
        _batch_common(p)
        p.add_argument("--output", required=True)
        if name != "column-export":
            p.add_argument("--dept", default="Accounts")
    p = sub.add_parser("department-report")
    _batch_common(p)
    p.add_argument("--roster-output", required=True)
    p.add_argument("--headcount-output", required=True)
    p.add_argument("--dept", default="Accounts")
    p = sub.add_parser("attendance-to-table")
    _batch_common(p)
    p.add_argument("--table", required=True)
    p = sub.add_parser("presence-upsert")
    p.add_argument("--table", required=True)
    p.add_argument("--file", required=True, help="one newly filed attendance file")
    p.add_argument("--input-format", default="text", choices=["text", "parquet"])
    p = sub.add_parser("compact-table", help="fold an upsert table's change log into one snapshot")
    p.add_argument("--table", required=True)
    p.add_argument("--keys", default="store_id,window_start")
    p = sub.add_parser("replay-to-topic")
    p.add_argument("--input-files", required=True)
    p.add_argument("--output-topic", required=True)

    p = sub.add_parser("publish-store-profit", help="window profits over a whole topic, published once")
    p.add_argument("--input-topic", required=True)
    p.add_argument("--output-topic", required=True)
    p.add_argument("--quarantine", required=True, help="folder for totals that cannot be rendered")
    p.add_argument("--overwrite", action="store_true")
    _window_options(p)

    for name in ("message-dedup", "topic-relay"):
        p = sub.add_parser(name)
        _stream_common(p)
        p.add_argument("--output-topic", required=True)
    p = sub.add_parser("topic-to-files", help="archive a topic as text files, which replay-to-topic can publish again")
    _stream_common(p)
    p.add_argument("--output", required=True, help="folder for the text files")
    p.add_argument("--index", required=True, help="table that says where each message lies")
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("sliding-store-profit-stream")
    _stream_common(p)
    _window_options(p)
    p.add_argument("--output-topic", required=True)
    p.add_argument("--quarantine", required=True, help="folder for totals that cannot be rendered")
    p.add_argument("--lateness", default="0 seconds", help="how long a window stays open after its end")
    p.add_argument("--missed", help="folder for the sales that no window counts, or not every one")
    p.add_argument("--max-ahead", type=int, default=3600, help="seconds that a sale may be stamped after its publish time")
    p.add_argument("--heartbeats", action="store_true", help="let messages that hold no record close the windows of an idle topic")
    p = sub.add_parser("sales-to-table")
    _stream_common(p)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    for name in ("store-profit-stream-totals", "store-profit-to-table", "early-store-profit"):
        p = sub.add_parser(name)
        _stream_common(p)
        p.add_argument("--table", required=True)
        _window_options(p)
        p.add_argument("--output-topic")
        p.add_argument("--quarantine")
        p.add_argument("--unrenderable", help="folder for totals that cannot be rendered as messages")
    for name in ("store-profit-increments", "merged-store-profit"):
        p = sub.add_parser(name)
        _stream_common(p)
        _window_options(p)
        p.add_argument("--output", required=True)
    p = sub.add_parser("count-triggered-profit")
    _stream_common(p)
    _window_options(p)
    p.add_argument("--output", required=True)
    p.add_argument("--count", type=int, default=2)
    p = sub.add_parser("files-to-topic")
    _stream_common(p, "--file-pattern")
    p.add_argument("--output-topic", required=True)
    p.add_argument("--max-file-age", default=ANY_AGE)
    p = sub.add_parser("stream-file-store-profit")
    _stream_common(p, "--file-pattern")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--max-file-age", default=ANY_AGE)
    _window_options(p)
    return top


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"sluice-{args.job}", master=args.master)
    job = args.job
    if job in ("department-roster", "department-roster-udtf"):
        batch_jobs.department_roster(spark, args.input, args.output, args.quarantine, args.dept, args.input_format,
                                     args.overwrite, user_function=job.endswith("udtf"))
    elif job == "filtered-export":
        batch_jobs.filtered_export(spark, args.input, args.output, args.quarantine, args.dept, args.input_format,
                                   args.overwrite)
    elif job == "column-export":
        batch_jobs.column_export(spark, args.input, args.output, args.quarantine, args.input_format, args.overwrite)
    elif job == "department-report":
        batch_jobs.department_report(spark, args.input, args.roster_output, args.headcount_output, args.quarantine,
                                     args.dept, args.input_format, args.overwrite)
    elif job == "attendance-to-table":
        batch_jobs.attendance_to_table(spark, args.input, args.table, args.quarantine, args.input_format,
                                       args.overwrite)
    elif job == "presence-upsert":
        batch_jobs.presence_upsert(spark, args.table, args.file, args.input_format)
    elif job == "compact-table":
        UpsertTable(args.table, args.keys.split(",")).compact(spark)
    elif job == "replay-to-topic":
        batch_jobs.replay_to_topic(spark, args.input_files, _topic(args, args.output_topic))
    elif job == "publish-store-profit":
        batch_jobs.publish_store_profit(spark, _topic(args, args.input_topic), _topic(args, args.output_topic), args.quarantine,
                                        overwrite=args.overwrite, **_windows(args))
    else:
        _wait(_start_stream(spark, args))


def _start_stream(spark, args):
    job, source = args.job, args.source
    common = {"max_files_per_trigger": args.max_files_per_trigger}
    if job in ("message-dedup", "topic-relay"):
        run = jobs.message_dedup if job == "message-dedup" else jobs.topic_relay
        return run(spark, _topic(args, source), _topic(args, args.output_topic), args.checkpoint,
                   _trigger(args, "10 seconds"), **common)
    if job == "topic-to-files":
        return archive_topic(spark, _topic(args, source), args.output, args.index, args.quarantine, args.checkpoint,
                             _trigger(args, "600 seconds"), **common)
    if job == "sliding-store-profit-stream":
        return jobs.sliding_store_profit_stream(spark, _topic(args, source), _topic(args, args.output_topic),
                                                args.checkpoint, lateness=args.lateness, trigger=_trigger(args, "10 seconds"),
                                                quarantine_path=args.quarantine, missed_path=args.missed, max_ahead_s=args.max_ahead,
                                                heartbeats=args.heartbeats, **_windows(args), **common)
    if job == "sales-to-table":
        return jobs.sales_to_table(spark, _topic(args, source), args.table, args.quarantine, args.checkpoint,
                                   _trigger(args, "10 seconds"), **common)
    if job in ("store-profit-stream-totals", "store-profit-to-table", "early-store-profit"):
        sink = _topic(args, args.output_topic) if args.output_topic else None
        default = "60 seconds" if job == "early-store-profit" else "10 seconds"
        queries = [jobs.store_profit_totals_stream(spark, _topic(args, source), args.table, f"{args.checkpoint}/totals",
                                                   sink=sink, trigger=_trigger(args, default),
                                                   unrenderable_path=args.unrenderable, **_windows(args), **common)]
        if args.quarantine:
            queries.append(jobs.city_quarantine_stream(spark, _topic(args, source), args.quarantine,
                                                       f"{args.checkpoint}/quarantine", cities=args.cities.split(","),
                                                       trigger=_trigger(args, default), **common))
        return queries
    if job in ("store-profit-increments", "merged-store-profit"):
        run = jobs.store_profit_increments if job == "store-profit-increments" else jobs.merged_store_profit
        return run(spark, _topic(args, source), args.output, args.checkpoint, trigger=_trigger(args, "10 seconds"), **_windows(args), **common)
    if job == "count-triggered-profit":
        return jobs.count_triggered_profit(spark, _topic(args, source), args.output, args.checkpoint, n=args.count,
                                           trigger=_trigger(args, "10 seconds"), **_windows(args), **common)
    if job == "files-to-topic":
        return jobs.files_to_topic(spark, source, _topic(args, args.output_topic), args.checkpoint,
                                   trigger=_trigger(args, "600 seconds"), max_file_age=args.max_file_age, **common)
    return jobs.stream_file_store_profit(spark, source, args.table, args.quarantine, args.checkpoint,
                                         trigger=_trigger(args, "600 seconds"), max_file_age=args.max_file_age,
                                         **_windows(args), **common)


if __name__ == "__main__":
    main()
