"""Command-line interface for the production jobs. Each job function's docstring is used as its help text."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigmaloom import schemas
from sigmaloom.jobs import housekeeping
from sigmaloom.jobs.alerts import replay_alerts
from sigmaloom.jobs.chain import run_csv_to_outbox
from sigmaloom.jobs.limits import Restatement, backfill_limits, run_nightly_limits
from sigmaloom.session import build_session
from sigmaloom.settings import PRODUCT_CHART, Chart
from sigmaloom.sources.alert_files import stream_alert_envelopes
from sigmaloom.sources.archive import read_archive
from sigmaloom.sources.limit_files import read_limits
from sigmaloom.sources.tables import stream_table
from sigmaloom.sources.views import UNALERTED_BREACHES_SQL, query_folders
from sigmaloom.streaming import ingest, live_tables
from sigmaloom.streaming.context import AlertContextTracker
from sigmaloom.streaming.cooldown import Cooldown
from sigmaloom.streaming.detector import start_detector
from sigmaloom.streaming.log_feeds import FinishedLogFeed, GrowingLogFeed, LogFeed
from sigmaloom.streaming.monitor import DailyCycle, Monitor
from sigmaloom.streaming.notifier import start_notifier
from sigmaloom.streaming.resends import start_deduplicator
from sigmaloom.streaming.runner import CONTINUOUS, ChainedQueries, RunConfig
from sigmaloom.streaming.silence import SilenceMonitor

_SENDER_HELP = "the function that sends, as module:name"


def _produce(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream CSV logs and send each row as a JSON record."""
    return ingest.start_producer(
        spark,
        args.csv,
        args.sender,
        args.progress,
        feed=_build_log_feed(args),
        run=_build_run_config(args),
    )


def _archive_csv(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream CSV logs into a typed archive partitioned by event hour."""
    return ingest.start_csv_archiver(
        spark,
        args.csv,
        args.archive,
        args.progress,
        feed=_build_log_feed(args),
        run=_build_run_config(args),
    )


def _archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream raw records into the raw archive, partitioned by arrival hour."""
    return ingest.start_raw_archiver(
        _stream_records(spark, args),
        args.archive,
        args.progress,
        run=_build_run_config(args),
    )


def _parse(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream raw records and parse them into a table of typed readings."""
    return ingest.start_parser(
        _stream_records(spark, args),
        args.table,
        args.progress,
        run=_build_run_config(args),
    )


def _detect(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream raw records and append the alerts they trigger."""
    records = _stream_records(spark, args)
    return start_detector(
        records,
        args.limits,
        args.alerts,
        args.progress,
        chart=_build_chart(args),
        run=_build_run_config(args),
    )


def _notify(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream alerts and publish a message for each."""
    return start_notifier(
        _stream_envelopes(spark, args),
        args.outbox,
        args.progress,
        args.sender,
        run=_build_run_config(args),
    )


def _monitor(spark: SparkSession, args: Namespace) -> ChainedQueries:
    """Stream raw records and publish a message for each alert they trigger."""
    monitor = Monitor(
        spark, args.limits, args.output, args.sender, chart=_build_chart(args)
    )
    return monitor.start(_stream_records(spark, args), _build_run_config(args))


def _cycle(spark: SparkSession, args: Namespace) -> ChainedQueries:
    """Stream and archive raw records, recompute limits every midnight, and publish a message for each alert."""
    return DailyCycle(spark, args.output, args.sender, _build_chart(args)).start(
        _stream_records(spark, args), _build_run_config(args)
    )


def _cooldown(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream alerts and write at most one message every fifteen minutes per product and alert type."""
    return Cooldown(spark, args.outbox, args.progress).start(
        _stream_envelopes(spark, args), _build_run_config(args)
    )


def _contexts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream alerts and readings, and store the measurements from the minute leading up to each alert."""
    tracker = AlertContextTracker(spark, args.table)
    return tracker.start(
        _stream_envelopes(spark, args),
        _stream_readings(spark, args),
        args.progress,
        _build_run_config(args),
    )


def _drop_resends(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream and deduplicate readings, appending only the first arrival of each."""
    return start_deduplicator(
        _stream_readings(spark, args),
        args.table,
        args.progress,
        run=_build_run_config(args),
    )


def _window_stats(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream readings and maintain ten-minute window statistics per machine and product."""
    return live_tables.start_window_stats(
        _stream_readings(spark, args),
        args.table,
        args.progress,
        run=_build_run_config(args),
    )


def _live_limits(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream readings and keep a limits folder up to date."""
    readings = _stream_readings(spark, args)
    return live_tables.start_live_limits(
        readings,
        args.limits,
        args.progress,
        chart=_build_chart(args),
        run=_build_run_config(args),
    )


def _status(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream readings and maintain the latest reading and status for each machine."""

    def load_limits(days: Collection[str]) -> DataFrame:
        return read_limits(spark, args.limits, days=days)

    return live_tables.start_machine_status(
        _stream_readings(spark, args),
        load_limits,
        args.table,
        args.progress,
        run=_build_run_config(args),
    )


def _silences(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream readings and record when machines stop sending data."""
    return SilenceMonitor(spark, args.table).start(
        _stream_readings(spark, args), args.progress, _build_run_config(args)
    )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish one day's limits from the raw archive."""
    run_nightly_limits(
        spark,
        args.archive,
        args.limits,
        args.as_of,
        clock_lead_hours=args.clock_lead_hours,
        chart=_build_chart(args),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the limits for every day from a table of readings."""
    backfill_limits(spark.read.parquet(args.readings), args.limits, _build_chart(args))


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the published limits to account for late-arriving readings."""
    Restatement(spark.read.parquet(args.readings), _build_chart(args)).merge_into(
        args.limits
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Run detection on a table of readings and write the alerts."""
    replay_alerts(
        spark.read.parquet(args.readings),
        read_limits(spark, args.limits),
        args.alerts,
        _build_chart(args),
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a table of readings and split it into clean and quarantined rows."""
    housekeeping.validate(
        spark.read.parquet(args.readings), args.clean, args.quarantine
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw archive into a typed table partitioned by event day."""
    housekeeping.compact(read_archive(spark, args.archive), args.table, args.quarantine)


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline once, from CSV logs to outbox messages."""
    run_csv_to_outbox(spark, args.csv, args.output)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables, and write its result as a new Parquet table."""
    args.query(spark, args.data).write.parquet(args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the folders, exposed as spc_archive, spc_limits and spc_alerts, and write a new Parquet table."""
    query_folders(
        spark, args.archive, args.limits, args.alerts, args.sql
    ).write.parquet(args.output)


def _stream_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(
        spark, args.records, schemas.STREAM_RECORDS, args.files_per_batch
    )


def _stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(spark, args.readings, schemas.READINGS, args.files_per_batch)


def _stream_envelopes(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.alerts:
        return stream_alert_envelopes(spark, args.alerts, args.files_per_batch)
    return stream_table(
        spark, args.envelopes, schemas.ALERT_ENVELOPES, args.files_per_batch
    )


def _build_run_config(args: Namespace) -> RunConfig:
    return RunConfig(args.once, args.interval, args.from_latest)


def _build_log_feed(args: Namespace) -> LogFeed:
    return GrowingLogFeed() if args.growing else FinishedLogFeed(args.files_per_batch)


def _build_chart(args: Namespace) -> Chart:
    return Chart(
        lookback_hours=args.lookback_hours,
        sigmas=args.sigmas,
        subgroup_size=args.subgroup_size,
    )


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"sigmaloom.plans.{name}")
    except (ImportError, AttributeError) as error:
        raise ValueError(f"There is no query {name}") from error


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected job function in `job`."""
    parser = ArgumentParser(
        prog="sigmaloom", description="Statistical process control jobs."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job: Callable, *folders: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command

    def add_streaming_job(
        name: str, job: Callable, *folders: str, can_skip: bool = True
    ) -> ArgumentParser:
        return _add_run_options(add_job(name, job, *folders, "progress"), can_skip)

    produce = _add_log_options(add_streaming_job("produce", _produce, "csv"))
    produce.add_argument(
        "--sender", required=True, type=resolve_name, help=_SENDER_HELP
    )
    _add_log_options(add_streaming_job("archive-csv", _archive_csv, "csv", "archive"))
    add_streaming_job("archive", _archive, "records", "archive", can_skip=False)
    add_streaming_job("parse", _parse, "records", "table")
    _add_chart_options(
        add_streaming_job("detect", _detect, "records", "limits", "alerts")
    )
    notify = _add_alert_source_options(add_streaming_job("notify", _notify, "outbox"))
    notify.add_argument("--sender", type=resolve_name, help=_SENDER_HELP)
    monitor = add_job("monitor", _monitor, "records", "limits", "output")
    for pipeline_command in (monitor, add_job("cycle", _cycle, "records", "output")):
        _add_chart_options(_add_run_options(pipeline_command, can_skip=True))
        pipeline_command.add_argument("--sender", type=resolve_name, help=_SENDER_HELP)
    _add_alert_source_options(add_streaming_job("cooldown", _cooldown, "outbox"))
    _add_alert_source_options(
        add_streaming_job("contexts", _contexts, "readings", "table")
    )
    add_streaming_job("drop-resends", _drop_resends, "readings", "table")
    add_streaming_job("window-stats", _window_stats, "readings", "table")
    _add_chart_options(
        add_streaming_job(
            "live-limits", _live_limits, "readings", "limits", can_skip=False
        )
    )
    add_streaming_job("status", _status, "readings", "limits", "table", can_skip=False)
    add_streaming_job("silences", _silences, "readings", "table")

    nightly = _add_chart_options(add_job("nightly", _nightly, "archive", "limits"))
    nightly.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="plant time of the run; now by default",
    )
    nightly.add_argument(
        "--clock-lead-hours",
        type=int,
        help="the most a clock runs ahead; skips older folders",
    )
    _add_chart_options(add_job("backfill", _backfill, "readings", "limits"))
    _add_chart_options(add_job("restate", _restate, "readings", "limits"))
    _add_chart_options(add_job("replay", _replay, "readings", "limits", "alerts"))
    add_job("validate", _validate, "readings", "clean", "quarantine")
    add_job("compact", _compact, "archive", "table", "quarantine")
    add_job("chain", _chain, "csv", "output")
    report = add_job("report", _report, "data", "output")
    report.add_argument(
        "query",
        type=_resolve_query,
        help="module and name, such as alerts.alert_episodes",
    )
    sql = add_job("sql", _sql, "archive", "limits", "alerts", "output")
    sql.add_argument(
        "sql",
        nargs="?",
        default=UNALERTED_BREACHES_SQL,
        help="by default, breaches without an alert",
    )
    return parser


def _add_run_options(command: ArgumentParser, can_skip: bool) -> ArgumentParser:
    command.set_defaults(from_latest=False)
    command.add_argument(
        "--once", action="store_true", help="stop when the source is exhausted"
    )
    command.add_argument(
        "--interval", default=CONTINUOUS.interval, help="how often to look for new data"
    )
    command.add_argument(
        "--files-per-batch", type=int, metavar="N", help="bound each micro-batch"
    )
    if can_skip:
        command.add_argument(
            "--from-latest", action="store_true", help="skip history on the first start"
        )
    return command


def _add_log_options(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--growing",
        action="store_true",
        help="follow logs that are still being written",
    )
    return command


def _add_chart_options(command: ArgumentParser) -> ArgumentParser:
    options = command.add_argument_group(
        "chart", "Give the jobs that learn and that apply limits the same values."
    )
    options.add_argument(
        "--lookback-hours", type=int, default=PRODUCT_CHART.lookback_hours
    )
    options.add_argument("--sigmas", type=float, default=PRODUCT_CHART.sigmas)
    options.add_argument(
        "--subgroup-size", type=int, default=PRODUCT_CHART.subgroup_size
    )
    return command


def _add_alert_source_options(command: ArgumentParser) -> ArgumentParser:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--alerts", metavar="FOLDER", help="the detector's alerts")
    source.add_argument(
        "--envelopes", metavar="FOLDER", help="a table of encoded alerts"
    )
    return command


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Streaming jobs block until they terminate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sigmaloom").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    run_job(spark, args)


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run the job selected by `args` in the given Spark session."""
    query = args.job(spark, args)
    if isinstance(query, ChainedQueries):
        query.wait()
    elif query:
        query.awaitTermination()
