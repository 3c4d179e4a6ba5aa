"""Run the session job: ``spark-submit --py-files sessionflow.zip -m sessionflow.streaming ...``
or ``python -m sessionflow.streaming ...``.

Reads the message stream from ``--source``, or from a broker's ``--topic``, writes sessions to
``--session-target`` (and rejects, and with ``--raw-events`` every parsed event)
and keeps its checkpoints under ``--checkpoint-dir``. Runs until stopped, or,
with ``--available-now``, until the input present at start is processed.
"""

from __future__ import annotations

import argparse
import json
import sys

from ..runtime import build_session
from ..sources.messages import read_kafka_messages
from .job import MAX_FILES, REPORT, await_all, start_session_job
from .report import JobReport, job_totals


#: Records of a topic that a micro-batch reads at most, so that a backlog never passes through state at once.
MAX_OFFSETS = 10_000_000


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="sessionflow.streaming", description=__doc__)
    where = p.add_mutually_exclusive_group(required=True)
    where.add_argument("--source", help="folder of message files (envelope columns)")
    where.add_argument("--bootstrap-servers", help="message broker (Kafka) to read --topic from")
    p.add_argument("--topic")
    p.add_argument("--max-offsets-per-trigger", type=int, default=MAX_OFFSETS,
                   help="records of the topic that a micro-batch reads at most")
    p.add_argument("--session-target", required=True)
    p.add_argument("--checkpoint-dir", required=True)
    p.add_argument("--reject-target")
    p.add_argument("--late-target", help="table of the events that are dropped as late")
    p.add_argument("--gap-seconds", type=float, default=300.0)
    p.add_argument("--lateness", default="1 hour", help="allowed lateness of publish time")
    p.add_argument("--raw-events", action=argparse.BooleanOptionalAction, default=False,
                   help="also append every parsed event to --raw-target")
    p.add_argument("--raw-target")
    p.add_argument("--trigger", default="30 seconds", help="processing-time trigger interval")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=MAX_FILES)
    args = p.parse_args(argv)
    if args.raw_events and not args.raw_target:
        p.error("--raw-events needs --raw-target")
    if bool(args.bootstrap_servers) != bool(args.topic):
        p.error("--bootstrap-servers and --topic belong together")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    queries = start_session_job(
        spark,
        args.source or read_kafka_messages(
            spark, args.bootstrap_servers, args.topic, max_offsets_per_trigger=args.max_offsets_per_trigger
        ),
        args.session_target,
        args.checkpoint_dir,
        gap_seconds=args.gap_seconds,
        lateness=args.lateness,
        raw_events=args.raw_events,
        raw_target=args.raw_target,
        reject_target=args.reject_target,
        available_now=args.available_now,
        processing_time=args.trigger,
        max_files_per_trigger=args.max_files_per_trigger,
        late_target=args.late_target,
    )
    await_all(queries.values())
    print(json.dumps(job_totals(JobReport(spark, f"{args.checkpoint_dir}/{REPORT}")).first().asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
