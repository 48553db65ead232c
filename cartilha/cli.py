"""Track a child-literacy indicator against its targets, on Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.times import to_utc
from cartilha.jobs import batch, bronze, ingest
from cartilha.lake import Lake, MissingTableError
from cartilha.monitoring.dashboard import monitoring_dashboard
from cartilha.monitoring.incidents import recent_incidents
from cartilha.monitoring.runs import last_run_stages, stage_latency
from cartilha.monitoring.volumes import count_table_rows
from cartilha.plans import build
from cartilha.plans.events import encode_updates
from cartilha.quality import gate, rules
from cartilha.reports import REPORTS
from cartilha.session import build_session, logger
from cartilha.streaming import landing, live
from cartilha.streaming.queue import MERGE_SECONDS, Queue

STREAM_JOBS = {
    "land": landing.land_events,
    "distinct": landing.collapse_redeliveries,
    "validate": landing.validate_events,
    "latest": live.track_latest_events,
    "merge": live.merge_arriving_events,
    "alerts": live.track_target_alerts,
    "activity": live.track_daily_activity,
}


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the monitored batch pipeline from the sources to gold."""
    return batch.run_batch(
        Lake(spark, args.lake), args.source, args.now, args.skip_extraction
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the source tables to a landing folder, with CSV samples."""
    return ingest.ingest_sources(spark, args.source, args.landing, args.samples)


def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive the landing folder as today's snapshot and load it into the bronze layer."""
    return bronze.load_bronze(spark, args.landing, args.lake, [args.now.date()])


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver layer from bronze."""
    build.rebuild_silver(Lake(spark, args.lake))


def _quality(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on the silver layer and log the results."""
    rules.evaluate_and_log_rules(Lake(spark, args.lake), args.now)


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold layer from silver."""
    build.rebuild_gold(Lake(spark, args.lake))


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine silver rows that fail a quality rule and rebuild gold from the valid rows."""
    return gate.quarantine_and_publish(spark, args.lake, run_time=args.now)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish rate updates to the queue as JSON messages."""
    messages = encode_updates(spark.read.parquet(args.updates), args.now)
    messages.write.mode("append").parquet(args.queue)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the queue of rate updates."""
    stream_options = args.files_per_portion, args.poll_every, args.merge_seconds
    queue = Queue.from_files(spark, args.queue, *stream_options)
    STREAM_JOBS[args.job](queue, Lake(spark, args.lake))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Drain the queue and rebuild only the tables downstream of events."""
    live.refresh_current_indicator(
        Queue.from_files(spark, args.queue), Lake(spark, args.lake)
    )


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll a bronze table back to an archived snapshot."""
    return bronze.restore_snapshot(Lake(spark, args.lake), args.table, args.day)


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the keys that differ between two archived snapshots of a table."""
    lake = Lake(spark, args.lake)
    return bronze.compare_snapshots(lake, args.table, args.since, args.day, args.key)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lost bronze event table from the archive."""
    bronze.replay_events(Lake(spark, args.lake))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show stage latency, recent quality incidents and the latest run."""
    if args.output:
        return monitoring_dashboard(spark, args.lake)
    for panel in (stage_latency, recent_incidents, last_run_stages):
        print(panel.__doc__)
        panel(spark, args.lake).show(args.show, truncate=False)
    return None


def _volumes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in the monitored tables."""
    return count_table_rows(Lake(spark, args.lake))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by appends to a table. Drain and stop its writers first."""
    Lake(spark, args.lake).compact(args.name)


def _expired(spark: SparkSession, args: Namespace) -> None:
    """Print the superseded table folders, for a retention job to delete."""
    for folder in Lake(spark, args.lake).expired_folders():
        print(folder)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis, audit or model."""
    report = REPORTS[args.report]
    kwargs = {"now": args.now} if "now" in inspect.signature(report).parameters else {}
    return report(spark, args.data, **kwargs)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the lake's tables, named like gold_meta_vs_resultado."""
    lake = Lake(spark, args.lake)
    for name in lake.versions.names():
        lake.read(name).createOrReplaceTempView(name.replace(".", "_"))
    return spark.sql(args.query)


# Maps each command handler to the arguments it accepts.
_COMMANDS = {
    _run: ["--source", "--lake", "--skip-extraction"],
    _ingest: ["--source", "--landing", "--samples"],
    _bronze: ["--landing", "--lake"],
    _silver: ["--lake"],
    _quality: ["--lake"],
    _gold: ["--lake"],
    _quarantine: ["--lake"],
    _publish: ["updates", "--queue"],
    _stream: [
        "job",
        "--queue",
        "--lake",
        "--files-per-portion",
        "--poll-every",
        "--merge-seconds",
    ],
    _refresh: ["--queue", "--lake"],
    _restore: ["table", "--day", "--lake"],
    _compare: ["table", "--since", "--day", "--key", "--lake"],
    _replay: ["--lake"],
    _dashboard: ["--lake"],
    _volumes: ["--lake"],
    _compact: ["name", "--lake"],
    _expired: ["--lake"],
    _report: ["report", "--data"],
    _sql: ["query", "--lake"],
}

_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "folder of NAME.parquet tables, or catalog:DATABASE",
    },
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--data": {"required": True, "help": "a lake or a source folder"},
    "--landing": {"required": True, "help": "folder of the extracted tables"},
    "--samples": {"required": True, "help": "folder for the CSV samples"},
    "--queue": {
        "required": True,
        "help": "folder in which Parquet files of messages arrive",
    },
    "--day": {"required": True, "type": date.fromisoformat, "help": "an archived day"},
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "an earlier archived day",
    },
    "--key": {
        "required": True,
        "nargs": "+",
        "help": "the columns that identify a record",
    },
    "--skip-extraction": {
        "action": "store_true",
        "help": "reuse the lake's landing folder",
    },
    "--files-per-portion": {"type": int, "help": "the most files to take at a time"},
    "--poll-every": {
        "help": "keep running and poll at this interval, such as '1 minute'"
    },
    "--merge-seconds": {
        "type": float,
        "default": MERGE_SECONDS,
        "help": "while polling, how often to merge what has arrived into the job's table",
    },
    "job": {"choices": STREAM_JOBS},
    "report": {"choices": REPORTS, "metavar": "REPORT", "help": "one of: %(choices)s"},
    "table": {"help": "a source table, such as alunos"},
    "updates": {"help": "Parquet with the columns of silver.eventos_indicador"},
    "name": {"help": "a stored table, such as governanca.log_execucoes"},
    "query": {"help": "the SQL text"},
}


def _instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--now",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO time to use for the clock",
    )
    common_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=50, help="result rows to print otherwise"
    )
    parser = argparse.ArgumentParser(prog="cartilha", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.removeprefix("_")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 for a failed stage or a missing table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(), args)
    except (batch.StageFailedError, MissingTableError) as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
