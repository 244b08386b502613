"""The command line: publish files, monitor the quotes, index the results, read them back, or run any named job."""

import argparse
import inspect
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from tapewatch import jobs
from tapewatch.operators.records import ANOMALY_DOCUMENT, MONTHLY_DOCUMENT
from tapewatch.operators.windows import AnomalyRule
from tapewatch.plans.deliveries import load_folder, publish_folder
from tapewatch.plans.inputs import read_ticks
from tapewatch.plans.published import top_anomalies, top_months
from tapewatch.session import build_session
from tapewatch.sinks.search import SearchIndex
from tapewatch.sources.topics import (
    ANOMALY_TOPIC,
    MONTHLY_TOPIC,
    QUOTE_TOPIC,
    SYMBOL_TOPIC,
    open_topic,
)
from tapewatch.streaming.indexing import RecordIndex
from tapewatch.streaming.job import run_jobs
from tapewatch.streaming.monitor import RECORDS_PER_TRIGGER, run_monitor
from tapewatch.streaming.publisher import FILES_PER_BATCH, FilePublisher

ADDRESS_HELP = "where the topics are: kafka://host:port, or a shared folder"
STATE_HELP = (
    "shared folder for the checkpoints and tables; a restart on the same folder resumes"
)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the lines of a folder of text files to a topic."""
    topic = open_topic(spark, args.address, args.topic, args.partitions)
    if args.state is None:
        if args.interval or args.files_per_batch != FILES_PER_BATCH:
            raise SystemExit("--interval and --files-per-batch need --state")
        publish_folder(spark, args.folder, topic, args.header_lines, args.feed)
        return
    publisher = FilePublisher(
        spark, topic, args.state, args.header_lines, args.feed, args.files_per_batch
    )
    with _graceful_shutdown_event() as stop:
        run_jobs([publisher.watching(args.folder)], args.interval, stop)


def produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a folder of symbol files and then one of quote files to the two input topics, each file once."""
    with _graceful_shutdown_event() as stop:
        run_jobs(_build_producers(spark, args), args.interval, stop)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder's new quote files into a typed table, and their bad lines into a quarantine table."""
    load_folder(spark, args.folder, args.destination, args.header_lines, args.feed)


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the symbol and quote topics into the monthly and anomaly topics."""
    rule = AnomalyRule(**_get_rule_overrides(args))
    history = read_ticks(spark, args.seed) if args.seed else None
    inputs = {
        "records_per_trigger": args.records_per_trigger,
        "history": history,
        "producers": _build_producers(spark, args),
    }
    with _graceful_shutdown_event() as stop:
        run_monitor(
            spark, args.address, args.state, rule, args.interval, stop, **inputs
        )


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed the two result topics into tables of the newest document per key."""
    indexes = _build_indexes(spark, args.state, args.search)
    feeds = [
        (job, open_topic(spark, args.address, topic).stream())
        for topic, job in indexes.items()
    ]
    with _graceful_shutdown_event() as stop:
        run_jobs(feeds, args.interval, stop)


def newest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest months and anomalies in the tables that the index command keeps."""
    indexes = _build_indexes(spark, args.state)
    top_months(indexes[MONTHLY_TOPIC].result(), args.count).show(
        args.count, truncate=False
    )
    top_anomalies(indexes[ANOMALY_TOPIC].result(), args.count).show(
        args.count, truncate=False
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on the archive, and show or save its result."""
    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {
        name: getattr(args, name) for name in ("destination", "address", "slices")
    }
    options = {
        name: value
        for name, value in {**options, "rule": _get_rule_overrides(args)}.items()
        if value
    }
    if refused := sorted(options.keys() - accepted.keys()):
        raise SystemExit(f"{args.job} takes no {' or '.join(refused)}")
    if "rule" in options:
        options["rule"] = replace(accepted["rule"].default, **options["rule"])
    result = job(spark, args.data_dir, **options)
    if args.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(args.output)


def _build_producers(
    spark: SparkSession, args: argparse.Namespace
) -> list[tuple[FilePublisher, DataFrame]]:
    def producer(
        name: str, folder: str, header_lines: int
    ) -> tuple[FilePublisher, DataFrame]:
        topic = open_topic(spark, args.address, name, args.partitions)
        state = f"{args.state}/{name}_publisher"
        return FilePublisher(
            spark, topic, state, header_lines, files_per_batch=args.files_per_batch
        ).watching(folder)

    symbols = (SYMBOL_TOPIC, args.symbol_files, args.symbol_header_lines)
    quotes = (QUOTE_TOPIC, args.quote_files, args.quote_header_lines)
    return [
        producer(name, folder, header_lines)
        for name, folder, header_lines in (symbols, quotes)
        if folder
    ]


def _build_indexes(
    spark: SparkSession, state: str, search: str | None = None
) -> dict[str, RecordIndex]:
    return {
        topic: RecordIndex(
            spark,
            document,
            f"{state}/{topic}_index",
            SearchIndex(search, topic) if search else None,
        )
        for topic, document in {
            MONTHLY_TOPIC: MONTHLY_DOCUMENT,
            ANOMALY_TOPIC: ANOMALY_DOCUMENT,
        }.items()
    }


def _get_rule_overrides(args: argparse.Namespace) -> dict:
    given = {field.name: getattr(args, field.name) for field in fields(AnomalyRule)}
    return {name: value for name, value in given.items() if value is not None}


@contextmanager
def _graceful_shutdown_event() -> Iterator[threading.Event]:
    """An event that SIGINT and SIGTERM set, so that the jobs stop in good order."""
    stop = threading.Event()
    previous = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("folder", help="folder of text files")
    files.add_argument(
        "--header-lines",
        type=int,
        default=1,
        help="lines to skip in each file (default: 1)",
    )
    files.add_argument(
        "--feed",
        type=int,
        default=0,
        help="the feed that delivered the files (default: 0)",
    )

    sending = argparse.ArgumentParser(add_help=False)
    sending.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="partitions of a Kafka topic (default: 1)",
    )
    sending.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="files to publish at a time",
    )

    headers = argparse.ArgumentParser(add_help=False)
    for kind in ("symbol", "quote"):
        headers.add_argument(
            f"--{kind}-header-lines",
            type=int,
            default=1,
            help=f"lines to skip in each {kind} file",
        )

    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--interval", help="keep running, with a batch this often, e.g. '10 seconds'"
    )

    rule = argparse.ArgumentParser(add_help=False)
    rule.add_argument("--window-days", type=int, help="length of a window (default: 3)")
    rule.add_argument(
        "--percent",
        type=float,
        help="price range above which a window is anomalous (default: 40)",
    )
    rule.add_argument(
        "--grace-days",
        type=int,
        help="how long a window takes late quotes after its end",
    )

    parser = argparse.ArgumentParser(prog="tapewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    options = command(publish, files, sending, live)
    options.add_argument("address", help=ADDRESS_HELP)
    options.add_argument("topic")
    options.add_argument(
        "--state",
        help="remember the published files in this folder, and publish only new ones",
    )

    options = command(produce, headers, sending, live)
    options.add_argument("symbol_files", help="folder of symbol files")
    options.add_argument("quote_files", help="folder of quote files")
    options.add_argument("address", help=ADDRESS_HELP)
    options.add_argument("state", help=STATE_HELP)

    command(load, files).add_argument("destination", help="folder for the two tables")

    options = command(monitor, rule, headers, sending, live)
    options.add_argument("address", help=ADDRESS_HELP)
    options.add_argument("state", help=STATE_HELP)
    options.add_argument(
        "--symbol-files", help="also publish the symbol files that land in this folder"
    )
    options.add_argument(
        "--quote-files", help="also publish the quote files that land in this folder"
    )
    options.add_argument(
        "--seed", help="start the monthly totals from the ticks of this archive"
    )
    options.add_argument(
        "--records-per-trigger",
        type=int,
        default=RECORDS_PER_TRIGGER,
        help="limit for Kafka topics",
    )

    options = command(index, live)
    options.add_argument("address", help=ADDRESS_HELP)
    options.add_argument("state", help=STATE_HELP)
    options.add_argument(
        "--search",
        help="also upsert the changed documents into Elasticsearch at this host:port",
    )

    options = command(newest)
    options.add_argument("state", help="the state folder of the index command")
    options.add_argument("--count", type=int, default=5)

    options = command(run, rule)
    options.add_argument(
        "job", choices=jobs.__all__, metavar="job", help="one of: %(choices)s"
    )
    options.add_argument("data_dir", help="the archive's folder")
    options.add_argument(
        "--destination", help="where a job that stores tables keeps them"
    )
    options.add_argument("--address", help=ADDRESS_HELP)
    options.add_argument(
        "--slices", type=int, help="in how many batches a stream replays the archive"
    )
    options.add_argument(
        "--output",
        help="save the result in this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    args.action(build_session(), args)
