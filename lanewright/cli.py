"""Run a freight dispatch job or query on Spark."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from lanewright.catalog import discover_queries
from lanewright.functions.times import as_utc
from lanewright.plans import dispatch, ingest, loads, refresh, roster, scorecard
from lanewright.plans.archive import LiveTables, archive_expired, compute_tier_sizes
from lanewright.plans.business_day import run_business_day
from lanewright.plans.catch_up import plan_catch_up
from lanewright.plans.history import write_load_changes, write_roster_history
from lanewright.plans.quarantine import run_quarantine
from lanewright.policy import CYCLE_INTERVAL, Policy
from lanewright.session import build_session
from lanewright.sources.commits import run_label
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables
from lanewright.streaming.dispatch import start_dispatch
from lanewright.streaming.feeds import read_feed, replay_shuffled
from lanewright.streaming.ingest import start_ingest
from lanewright.streaming.live import start_live_dispatch
from lanewright.streaming.notices import start_notice_watch
from lanewright.streaming.roster import start_toggles
from lanewright.streaming.scorecard import (
    start_corrected_scorecard,
    start_rolling_scorecard,
)
from lanewright.streaming.tracking import start_positions, start_sessions

# Streaming job name -> (start function, source tables, option names).
STREAMS = {
    "toggles": (start_toggles, ["toggles"], []),
    "positions": (start_positions, ["callins"], []),
    "sessions": (start_sessions, ["callins"], []),
    "ingest": (start_ingest, ["payloads"], []),
    "scorecard": (start_rolling_scorecard, ["movements"], ["run_at", "policy"]),
    "corrections": (
        start_corrected_scorecard,
        ["movement_updates"],
        ["run_at", "policy"],
    ),
    "notices": (start_notice_watch, ["reassignments", "mail_log"], ["policy"]),
    "dispatch": (start_dispatch, ["movements"], ["policy"]),
    "live": (
        start_live_dispatch,
        ["movement_updates", "callins", "toggles"],
        ["policy"],
    ),
}

INGESTS = {
    "search": ingest.ingest_searches,
    "callins": ingest.ingest_callins,
    "queue": ingest.ingest_queue,
}


def score(store: Store, args: Namespace) -> DataFrame:
    """Score every rep, refresh office status, save the roster and queue the digest."""
    options = {
        "refresh_office": not args.keep_office_status,
        "list_everyone": args.list_everyone,
    }
    if args.from_responses:
        return scorecard.run_daily_from_responses(
            store, store.inputs.payloads, args.run_at, args.policy, **options
        )
    return scorecard.run_daily_scorecard(store, args.run_at, args.policy, **options)


def backfill(store: Store, args: Namespace) -> DataFrame:
    """Rebuild the scorecards of past daily runs."""
    return scorecard.run_backfill(
        store, args.first, args.last, args.policy, only_missing=args.only_missing
    )


def rescore(store: Store, args: Namespace) -> DataFrame:
    """Incrementally refresh stored scores from load updates; the first run computes all scores."""
    refresh.seed_scores(store, store.inputs.callins, args.run_at, args.policy)
    updates = store.inputs.movement_updates
    callins = store.spark.read.parquet(args.new_callins) if args.new_callins else None
    changed_scores = refresh.refresh_scores(
        store, updates, args.run_at, args.label, args.policy, new_callins=callins
    )
    refresh.publish_scores(store)
    return changed_scores


def outcomes(store: Store, args: Namespace) -> DataFrame:
    """Write one fact row per delivery, partitioned by arrival date."""
    return scorecard.write_load_outcomes(store, args.run_at, args.policy)


def cycle(store: Store, args: Namespace) -> DataFrame:
    """Assign waiting loads to eligible reps and queue their notices."""
    if args.from_responses:
        payloads = store.inputs.payloads
        return dispatch.run_dispatch_from_responses(
            store, payloads, args.run_at, args.policy
        )
    return dispatch.run_dispatch_cycle(
        store, args.run_at, args.policy, drain=args.drain
    )


def catch_up(store: Store, args: Namespace) -> DataFrame:
    """Run the dispatch cycles missed between a given time and the run time."""
    plan = plan_catch_up(store, args.since, args.run_at, args.policy)
    dispatch.apply_pending_plans(store, args.policy)
    return plan


def toggle(store: Store, args: Namespace) -> None:
    """Merge in-office toggle requests into the roster."""
    roster.merge_toggles(store, store.inputs.toggles, args.label)


def put(store: Store, args: Namespace) -> None:
    """Upsert full rows into the roster."""
    roster.merge_puts(store, store.inputs.roster_puts, args.label)


def import_roster(store: Store, args: Namespace) -> DataFrame:
    """Validate a roster export and write it as a typed table."""
    export_df = store.spark.read.load(args.export, format=args.format)
    return roster.import_typed_roster(store, export_df, args.label)


def export_roster(store: Store, args: Namespace) -> None:
    """Export the typed roster in its raw format as JSON Lines."""
    roster.export_typed_roster(store, args.folder)


def report(store: Store, args: Namespace) -> DataFrame:
    """Report every rep's percentages, without contact details."""
    return roster.write_report(store, args.label, args.policy)


def day(store: Store, args: Namespace) -> DataFrame:
    """Score reps as of the run time, apply later toggles, dispatch loads and report."""
    return run_business_day(store, args.run_at, args.dispatch_at, args.policy)


def merge_updates(store: Store, args: Namespace) -> None:
    """Merge accepted updates into the load table."""
    updates = store.inputs.read_whole("movement_updates")
    loads.merge_load_updates(store, updates, args.label, args.policy)


def roster_history(store: Store, args: Namespace) -> DataFrame:
    """Write the version history of each roster row, derived from puts and toggles."""
    return write_roster_history(store, args.label)


def load_changes(store: Store, args: Namespace) -> DataFrame:
    """Write a change log of the accepted load updates."""
    return write_load_changes(store, args.label, args.policy)


def archive(store: Store, args: Namespace) -> DataFrame:
    """Archive deliveries older than the scoring window, along with all related records."""
    archive_expired(store, args.cutoff or args.policy.cutoff(args.run_at), args.policy)
    return compute_tier_sizes(store)


def patch_documents(store: Store, args: Namespace) -> DataFrame:
    """Write the raw document of each reassigned load with its new dispatcher."""
    inputs = store.inputs
    return loads.write_patched_documents(
        inputs.reassignments, inputs.payloads, args.folder
    )


def export_stops(store: Store, args: Namespace) -> DataFrame:
    """Export every stop's times in UTC as JSON Lines."""
    return loads.write_stop_times(store.loads.read(), args.folder)


def decode(store: Store, args: Namespace) -> DataFrame:
    """Parse the raw responses of one endpoint into a table."""
    return INGESTS[args.endpoint](store, store.inputs.payloads, args.label)


def read_landed(store: Store, args: Namespace) -> DataFrame:
    """Ingest loads from a landing folder of JSON Lines files."""
    landed_df = ingest.ingest_landed_files(
        store, args.folder, args.label, whole_files=args.whole_files
    )
    return ingest.count_load_copies(landed_df, args.policy)


def quarantine(store: Store, args: Namespace) -> DataFrame:
    """Validate all raw inputs and quarantine the invalid records."""
    return run_quarantine(store, args.label, args.policy)


def stream(store: Store, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land under FEEDS/TABLE."""
    start_job, tables, options = STREAMS[args.job]
    job = partial(
        start_job, store, **{option: getattr(args, option) for option in options}
    )
    if args.replay:
        replay_shuffled(store.inputs, tables, partial(job, interval=None))
        return
    feeds = (read_feed(store.spark, table, f"{args.feeds}/{table}") for table in tables)
    interval = None if args.once else timedelta(seconds=args.interval_seconds)
    job(*feeds, interval=interval).awaitTermination()


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _add_job(
    add_parser: Callable[..., ArgumentParser], job: Callable
) -> ArgumentParser:
    parser = add_parser(
        job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
    )
    parser.add_argument(
        "--store", required=True, help="shared folder for state and outputs"
    )
    parser.add_argument(
        "--run-at",
        type=_moment,
        default=datetime.now(UTC),
        help="ISO time, UTC unless it has an offset; a repeat finishes that run (default: now)",
    )
    policy_group = parser.add_argument_group("policy")
    for field in fields(Policy):
        option = f"--{field.name.replace('_', '-')}"
        policy_group.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
    parser.set_defaults(run=job, live_tier=False)
    return parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lanewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common = ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--output", help="new folder for the result, instead of showing its start"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    add_parser = partial(subparsers.add_parser, parents=[common])
    add_job = partial(_add_job, add_parser)

    subparsers.add_parser("list", help="Name the ready-made queries.")
    query_parser = add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")

    score_parser = add_job(score)
    score_parser.add_argument(
        "--from-responses", action="store_true", help="score from raw responses"
    )
    score_parser.add_argument("--keep-office-status", action="store_true")
    score_parser.add_argument(
        "--list-everyone", action="store_true", help="name all reps in the digest"
    )
    cycle_parser = add_job(cycle)
    for job_parser in (score_parser, cycle_parser):
        job_parser.add_argument(
            "--live-tier", action="store_true", help="skip what has been archived"
        )
    mode_group = cycle_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--from-responses", action="store_true", help="serve in the polls' order"
    )
    mode_group.add_argument(
        "--drain", action="store_true", help="go round until no load waits"
    )
    backfill_parser = add_job(backfill)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--only-missing", action="store_true", help="keep the stored dates"
    )
    add_job(rescore).add_argument(
        "--new-callins", help="Parquet call-ins since the last run"
    )
    add_job(catch_up).add_argument(
        "since", type=_moment, help="time of the first missed cycle"
    )
    add_job(day).add_argument("dispatch_at", type=_moment)
    import_parser = add_job(import_roster)
    import_parser.add_argument("export")
    import_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    add_job(decode).add_argument("endpoint", choices=INGESTS)
    landed_parser = add_job(read_landed)
    landed_parser.add_argument("folder")
    landed_parser.add_argument(
        "--whole-files", action="store_true", help="one body per file, not line"
    )
    for job in (export_roster, export_stops, patch_documents):
        add_job(job).add_argument("folder")
    for job in (toggle, put, report, outcomes, merge_updates, quarantine):
        add_job(job)
    add_job(roster_history)
    add_job(load_changes)
    add_job(archive).add_argument(
        "--cutoff", type=_moment, help="default: that of the run time"
    )
    stream_parser = add_job(stream)
    stream_parser.add_argument("job", choices=STREAMS)
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds")
    source_group.add_argument(
        "--replay", action="store_true", help="fill a new store from --data"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="take what has landed, then stop"
    )
    stream_parser.add_argument(
        "--interval-seconds", type=float, default=CYCLE_INTERVAL.total_seconds()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"lanewright {args.command}", spark_conf)
    if args.command == "query":
        result = discover_queries()[args.name](spark, args.data)
    else:
        args.policy = Policy(
            **{field.name: getattr(args, field.name) for field in fields(Policy)}
        )
        args.label = run_label(
            f"{args.command}{getattr(args, 'endpoint', '')}", args.run_at
        )
        inputs = Tables(spark, args.data)
        if args.live_tier:
            inputs = LiveTables(spark, args.data, args.store)
        result = args.run(Store(inputs, args.store), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
