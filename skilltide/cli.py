"""Command-line interface for all jobs and predefined queries."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skilltide.functions.dates import as_utc
from skilltide.operators import feed, rankings, serving
from skilltide.plans.catalog import QUERIES
from skilltide.plans.inputs import load_tagger
from skilltide.session import build_session
from skilltide.sources import readers, schemas
from skilltide.sources.dictionaries import load_vocabulary
from skilltide.sources.files import Location
from skilltide.sources.storage import table_sizes
from skilltide.sources.store import Store
from skilltide.streaming import activation, reports
from skilltide.streaming import ingest as live_ingest
from skilltide.streaming import listings as live_listings
from skilltide.streaming import usage as live_usage
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows import (
    bulk_load,
    daily_cycle,
    ingest,
    keys,
    metering,
    retention,
    trickle,
)
from skilltide.workflows.compaction import compact
from skilltide.workflows.feed_views import RANKED_PAGES, TRACKED_PAGES
from skilltide.workflows.publishing import write_records

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_FEED_STREAMS = ("ingest", "leaderboard", "listing-status")
_REQUEST_STREAM_STARTERS = {
    "key-usage": live_usage.start_key_usage,
    "hourly-traffic": live_usage.start_hourly_traffic,
    "request-log": live_usage.start_request_log,
}
# Auxiliary tables that streaming jobs append files to on every micro-batch.
_APPENDED_TABLES = (
    ingest.FEED_REJECTS,
    trickle.COUNTED_PAGES,
    trickle.POSTING_ORIGINS,
    RANKED_PAGES,
    TRACKED_PAGES,
    metering.METERED_REQUESTS,
    live_usage.COUNTED_REQUESTS,
    live_usage.MONITORED_REQUESTS,
    live_usage.LOGGED_REQUESTS,
    live_usage.REQUEST_LOG,
    activation.PROCESSED_REQUESTS,
    activation.WAITING_CALLS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report as JSON records, or save it with ``--save-to``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skilltide").setLevel(logging.INFO)
    report = args.run(build_session(args.master, dict(args.conf)), args)
    if report is None:
        return
    if args.save_to:
        report.write.parquet(args.save_to)
        return
    records = report.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    lines = [line for (line,) in records.take(args.show + 1)]
    for line in lines[: args.show]:
        print(line)
    if len(lines) > args.show:
        logging.getLogger(__name__).warning(
            "there are more rows; see --show and --save-to"
        )


def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the four stored tables, empty or from a folder of existing ones."""
    store = _store(spark, args, must_exist=False)
    store.create()
    if args.copy_from:
        store.import_tables(args.copy_from)
    return table_sizes(store)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the new postings of landed feed pages and merge their daily skill counts."""
    store = _store(spark, args)
    pages = _read_input(spark, args, schemas.FEED_PAGES)
    ingest.ingest(
        store, pages, load_tagger(spark, store.root), args.source, args.strict
    )
    return ingest.get_daily_summary(store).orderBy("day", ascending=False)


def _daily_cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest and then clean up, for every new snapshot, and apply pages that came late."""
    store = _store(spark, args)
    pages = _read_input(spark, args, schemas.FEED_PAGES)
    tagger = load_tagger(spark, store.root)
    daily_cycle.run_cycles(
        store, pages, tagger, args.source, args.keep_jobs_days, args.keep_logs_days
    )


def _cleanup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete expired postings and log rows, and report the tables before and after."""
    store = _store(spark, args)
    return retention.apply_retention(
        store, args.now, args.keep_jobs_days, args.keep_logs_days
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete the expired rows of one table, and print their number."""
    store = _store(spark, args)
    if args.table == "jobs":
        deleted_count = retention.purge_jobs(
            store, args.now.date(), args.keep_jobs_days
        )
    else:
        deleted_count = retention.purge_logs(store, args.now, args.keep_logs_days)
    print(json.dumps({"deleted": deleted_count}))


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the small files that frequent appends leave in the stored tables."""
    store = _store(spark, args)
    compact(store, (*schemas.STORED_TABLES, *_APPENDED_TABLES))
    return table_sizes(store)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bulk-load JSON inserts, with defaults filled and constraints enforced."""
    inserts = _read_input(spark, args, schemas.PENDING_INSERTS)
    return bulk_load.load(_store(spark, args), inserts, args.now)


def _register_keys(spark: SparkSession, args: Namespace) -> None:
    """Store the digests of API keys issued elsewhere."""
    keys.register_keys(
        _store(spark, args), _read_input(spark, args, schemas.REGISTRATIONS)
    )


def _revoke_keys(spark: SparkSession, args: Namespace) -> None:
    """Deactivate API keys by id."""
    keys.revoke_keys(_store(spark, args), args.ids)


def _expire_keys(spark: SparkSession, args: Namespace) -> None:
    """Deactivate the API keys that were created before a moment."""
    keys.expire_keys(_store(spark, args), args.created_before)


def _delete_inactive_keys(spark: SparkSession, args: Namespace) -> None:
    """Delete deactivated API keys, and keep their log rows without a key."""
    keys.delete_inactive_keys(_store(spark, args))


def _meter(spark: SparkSession, args: Namespace) -> None:
    """Count a batch of API requests against their keys, and log the successful ones."""
    metering.meter(_store(spark, args), _read_input(spark, args, schemas.REQUESTS))


def _trending(spark: SparkSession, args: Namespace) -> None:
    """Print the most mentioned skills as the body of an API response."""
    start_date = rankings.lookback_start(args.as_of, args.lookback_days)
    counts = _store(spark, args).read_since(schemas.SKILLS, start_date)
    ranking = rankings.trending(
        counts, args.as_of, args.lookback_days, args.limit, args.role
    )
    rows = ranking.orderBy("rank").select("skill", "count").collect()
    print(json.dumps({"data": [row.asDict() for row in rows]}))


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a batch of trending-skills calls, as JSON records in a new folder."""
    store = _store(spark, args)
    requests = _read_input(spark, args, schemas.REQUESTS)
    stored_tables = store.read(schemas.API_KEYS), store.read(schemas.SKILLS)
    write_records(
        serving.build_trending_responses(requests, *stored_tables), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing folder."""
    store = _store(spark, args, must_exist=args.job == "meter")
    options = StreamOptions(args.checkpoint, args.interval)
    table = schemas.FEED_PAGES if args.job in _FEED_STREAMS else schemas.REQUESTS
    df = readers.stream_input(
        spark, args.input, table, args.format, args.files_per_batch
    )
    if args.job == "ingest":
        tagger = load_tagger(spark, store.root)
        query = live_ingest.start_ingest(df, store, tagger, options, args.source)
    elif args.job == "leaderboard":
        vocabulary = load_vocabulary(spark, store.root)
        query = live_listings.start_leaderboard(df, store, vocabulary, options)
    elif args.job == "listing-status":
        query = live_listings.start_listing_status(df, store, options, args.source)
    elif args.job == "meter":
        query = live_usage.start_metering(df, store, options)
    elif args.job in _REQUEST_STREAM_STARTERS:
        query = _REQUEST_STREAM_STARTERS[args.job](
            df, keys=store, store=store, options=options
        )
    elif args.job == "key-activation":
        query = activation.start_key_activation(
            _read_registration_stream(spark, args), df, store, store, options
        )
    else:
        return reports.run_reports(
            _read_registration_stream(spark, args), df, store, store, options
        )
    query.awaitTermination()


def _read_registration_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.registrations:
        raise SystemExit(f"{args.job} needs --registrations")
    return readers.stream_input(
        spark,
        args.registrations,
        schemas.REGISTRATIONS,
        args.format,
        args.files_per_batch,
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables, such as a store, without changing it."""
    query = QUERIES[args.name]
    return query(
        spark,
        args.folder,
        **{p.name: getattr(args, p.name) for p in _get_query_parameters(query)},
    )


def build_parser() -> ArgumentParser:
    """Build the parser for all commands. Clock options default to the current UTC time."""
    parser = ArgumentParser(
        "skilltide", description="Skill-demand analytics and API metering."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf", **_key_value_option("SETTING=VALUE"), help="a Spark setting"
    )
    parser.add_argument("--show", type=int, default=100, help="report rows to print")
    parser.add_argument("--save-to", help="new folder for the whole report, as Parquet")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(timezone.utc)

    store_opts = ArgumentParser(add_help=False)
    store_opts.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    store_opts.add_argument(
        "--location", **_key_value_option("TABLE=FOLDER"), help="a table kept elsewhere"
    )
    grain = schemas.DEFAULT_GRAIN.name.lower()
    store_opts.add_argument(
        "--grain", choices=("day", "month"), default=grain, help="of new tables"
    )
    input_opts = ArgumentParser(add_help=False)
    input_opts.add_argument(
        "--input", required=True, help="file or folder of landed input"
    )
    input_opts.add_argument("--format", choices=readers.FORMATS, default="parquet")
    source_opts = ArgumentParser(add_help=False)
    source_opts.add_argument(
        "--source", default=feed.DEFAULT_SOURCE, help="name of the job board"
    )
    clock_opts = ArgumentParser(add_help=False)
    clock_opts.add_argument(
        "--now", type=_parse_utc_timestamp, default=now, help="ISO 8601 time"
    )
    retention_opts = ArgumentParser(add_help=False)
    retention_opts.add_argument(
        "--keep-jobs-days", type=int, default=retention.JOB_RETENTION_DAYS
    )
    retention_opts.add_argument(
        "--keep-logs-days", type=int, default=retention.LOG_RETENTION_DAYS
    )

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        command = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    add_command("init", _init, store_opts).add_argument(
        "--copy-from", help="folder of tables to import"
    )
    add_command("ingest", _ingest, store_opts, input_opts, source_opts).add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad listing instead of quarantining it",
    )
    add_command(
        "daily-cycle", _daily_cycle, store_opts, input_opts, source_opts, retention_opts
    )
    add_command("cleanup", _cleanup, store_opts, clock_opts, retention_opts)
    add_command("purge", _purge, store_opts, clock_opts, retention_opts).add_argument(
        "table", choices=("jobs", "logs")
    )
    add_command("compact", _compact, store_opts)
    add_command("load", _load, store_opts, input_opts, clock_opts)
    add_command("register-keys", _register_keys, store_opts, input_opts)
    add_command("revoke-keys", _revoke_keys, store_opts).add_argument(
        "ids", type=int, nargs="+"
    )
    add_command("expire-keys", _expire_keys, store_opts).add_argument(
        "created_before", type=_parse_utc_timestamp
    )
    add_command("delete-inactive-keys", _delete_inactive_keys, store_opts)
    add_command("meter", _meter, store_opts, input_opts)
    add_command("answer", _answer, store_opts, input_opts).add_argument(
        "--output", required=True
    )

    trending = add_command("trending", _trending, store_opts)
    trending.add_argument("--as-of", type=date.fromisoformat, default=now.date())
    trending.add_argument(
        "--lookback-days",
        type=_parse_positive_int,
        default=rankings.TRENDING_LOOKBACK_DAYS,
    )
    trending.add_argument(
        "--limit", type=_parse_positive_int, default=rankings.TRENDING_LIMIT
    )
    trending.add_argument("--role", help="part of a role name")

    stream = add_command("stream", _stream, store_opts, input_opts, source_opts)
    jobs = (
        *_FEED_STREAMS,
        *_REQUEST_STREAM_STARTERS,
        "meter",
        "key-activation",
        "reports",
    )
    stream.add_argument("job", choices=jobs)
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder of this job's own"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream.add_argument(
        "--registrations", help="landed registrations, for key-activation, reports"
    )
    stream.add_argument("--files-per-batch", type=_parse_positive_int)

    _add_query_subcommands(
        add_command("query", _query), clock_defaults={"now": now, "as_of": now.date()}
    )
    return parser


def _add_query_subcommands(
    query_parser: ArgumentParser, clock_defaults: dict[str, date]
) -> None:
    """Add a subcommand for each predefined query, with one option per query parameter."""
    converters = {int: int, date: date.fromisoformat, datetime: _parse_utc_timestamp}
    subparsers = query_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        summary = inspect.getdoc(query)
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.add_argument("folder", help="folder of tables")
        for parameter in _get_query_parameters(query):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converters.get(parameter.annotation, str),
                default=clock_defaults.get(parameter.name, parameter.default),
                help="default: %(default)s",
            )


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _key_value_option(metavar: str) -> dict:
    """Return the ``add_argument`` kwargs for a repeatable ``name=value`` option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        if "=" not in text:
            raise ArgumentTypeError(f"expected {metavar}")
        return tuple(text.split("=", 1))

    return {
        "action": "append",
        "type": parse_key_value,
        "default": [],
        "metavar": metavar,
    }


def _parse_utc_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _store(spark: SparkSession, args: Namespace, must_exist: bool = True) -> Store:
    if must_exist and not Location(spark, args.store).exists():
        raise SystemExit(
            f"there is no store at {args.store}; create one with 'skilltide init'"
        )
    return Store(
        spark, args.store, schemas.Grain[args.grain.upper()], dict(args.location)
    )


def _read_input(
    spark: SparkSession, args: Namespace, table: schemas.Table
) -> DataFrame:
    return readers.read_input(spark, args.input, table, args.format)
