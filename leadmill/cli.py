"""Load, search and maintain a warehouse of leads from the company registry."""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadmill.catalog import STREAMS, discover_queries, parse_query_arguments
from leadmill.intake.extract import extract_archives
from leadmill.intake.fetch import fetch_archives
from leadmill.intake.landing import plan_downloads
from leadmill.intake.manifest import (
    LOOK_BACK_DAYS,
    find_changed_months,
    build_mirror_listing,
)
from leadmill.plans.backfill import backfill
from leadmill.plans.load import LoadReport, load_month
from leadmill.plans.maintenance import compact, merge_release
from leadmill.plans.recovery import recover
from leadmill.plans.refresh import refresh
from leadmill.schemas import MONTH_COLUMN
from leadmill.serving.export import LeadExport
from leadmill.serving.search import DEFAULT_LIMIT, InvalidSearch, LeadSearch
from leadmill.session import build_session
from leadmill.sources.delimited import ENCODING
from leadmill.sources.files import scan_landing_area
from leadmill.sources.releases import IncompleteRelease, Registry, read_release
from leadmill.sources.share import MAX_CONNECTIONS, WebDavShare
from leadmill.storage.warehouse import Warehouse
from leadmill.streaming.job import read_parquet_stream

log = logging.getLogger(__name__)

# Exit code for a job that ran but left work for a later run.
EXIT_INCOMPLETE = 3

# Read the WebDAV token from the environment to keep it out of process listings.
TOKEN_ENV_VAR = "LEADMILL_SHARE_TOKEN"


def run_setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing warehouse tables."""
    Warehouse(spark, args.warehouse).setup()


def run_fetch(spark: SparkSession, args: Namespace) -> int | None:
    """Download missing archives for recently changed releases."""
    return (
        None
        if _fetch_missing_archives(_load_listing(spark, args), args)
        else EXIT_INCOMPLETE
    )


def run_extract(spark: SparkSession, args: Namespace) -> int | None:
    """Extract a month's landed archives and report any that are corrupt."""
    landed_df = scan_landing_area(spark, f"{args.landing}/{args.month}")
    failed_df = extract_archives(landed_df, args.output).failed
    _print_json_rows(failed_df)
    return None if failed_df.isEmpty() else EXIT_INCOMPLETE


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load a month's extracted files into the warehouse."""
    _print_load_reports(
        [load_month(spark, args.input, args.warehouse, args.month, args.encoding)]
    )


def run_refresh(spark: SparkSession, args: Namespace) -> int | None:
    """Extract and load recently changed releases, fetching them first if a source URL is set."""
    listing = _load_listing(spark, args)
    if args.source_url:
        _fetch_missing_archives(listing, args)
    landed_df = scan_landing_area(spark, args.landing)
    report = refresh(
        listing,
        landed_df,
        args.warehouse,
        args.as_of,
        args.days,
        not args.refuse_damaged,
    )
    Warehouse(spark, args.warehouse).free_own()
    _print_load_reports(report.loaded)
    return EXIT_INCOMPLETE if report.stopped_at else None


def run_recover(spark: SparkSession, args: Namespace) -> int | None:
    """Quarantine and refetch corrupt archives from recent releases, then load the missing leads."""
    listing = _load_listing(spark, args)
    report = recover(
        listing,
        _create_share_client(args),
        args.landing,
        args.warehouse,
        args.as_of,
        args.days,
    )
    Warehouse(spark, args.warehouse).free_own()
    _print_json_rows(report.failed)
    _print_load_reports(report.refresh.loaded)
    return (
        EXIT_INCOMPLETE
        if report.refresh.stopped_at or not report.failed.isEmpty()
        else None
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill every month in the parsed tables that is not yet fully loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_load_reports(backfill(warehouse, Registry.from_folder(spark, args.data)))
    warehouse.free_own()


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the extracted files of a republished release into the stored month."""
    release = read_release(spark, args.input, args.month, args.encoding)
    actions_df = merge_release(_open_existing_warehouse(spark, args), release)
    _print_json_rows(actions_df.groupBy("merge_action").count().orderBy("merge_action"))


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the history table, or a single month, into a small number of sorted files."""
    compact(
        _open_existing_warehouse(spark, args).history,
        [args.month] if args.month else None,
    )


def run_unused(spark: SparkSession, args: Namespace) -> None:
    """List folders of superseded data and incomplete writes for a retention job to delete."""
    for folder in _open_existing_warehouse(spark, args).superseded():
        print(folder)


def run_search(spark: SparkSession, args: Namespace) -> None:
    """Print leads as JSON lines, optionally filtering a month by CNPJ, state, activity or market."""
    search = LeadSearch(_open_existing_warehouse(spark, args).history.read())
    filter_args = {
        name: vars(args)[name] for name in ("cnpj", "cnae", "municipio", "uf", "month")
    }
    filters = {name: value for name, value in filter_args.items() if value is not None}
    match list(filters):
        case []:
            _print_json_rows(search.all(args.limit, args.offset))
        case ["cnpj", "month"]:
            _print_json_rows(search.by_cnpj(*filters.values()))
        case ["uf", "month"]:
            _print_json_rows(
                search.by_state(*filters.values(), args.limit, args.offset)
            )
        case ["cnae", "month"]:
            _print_json_rows(
                search.by_activity(*filters.values(), args.limit, args.offset)
            )
        case ["cnae", "municipio", "uf", "month"]:
            _print_json_rows(
                search.by_activity_and_place(*filters.values(), args.limit, args.offset)
            )
        case _:
            raise InvalidSearch(
                "Give no filter, or --month with --cnpj, --uf, --cnae, "
                "or all of --cnae, --municipio and --uf"
            )


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables and print the result as JSON lines."""
    _open_existing_warehouse(spark, args).register_views()
    _print_json_rows(spark.sql(args.statement))


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a month's leads as delimited files and print the output folder for each state."""
    exporter = LeadExport(spark, args.output, args.month)
    exporter.write(_open_existing_warehouse(spark, args).history.read(args.month))
    for folder in exporter.states():
        print(folder)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables and write the result to a new Parquet folder."""
    query = discover_queries()[args.query]
    defaults = {
        "as_of": args.as_of,
        "output": args.files or f"{args.output.rstrip('/')}-files",
    }
    try:
        arguments = parse_query_arguments(query, args.set or [], defaults)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    query(spark, args.data, **arguments).write.parquet(args.output)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in a folder, either once or on a trigger interval."""
    job = STREAMS[args.job].from_folder(spark, args.output, args.data)
    stream_df = read_parquet_stream(
        spark, args.inbox, job.streamed_table, args.files_per_batch
    )
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


_ARGUMENTS = {
    "statement": {"help": "the query"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAMS)},
    "--warehouse": {"help": "the warehouse folder"},
    "--landing": {"help": "the folder of landed archives, one subfolder per month"},
    "--input": {"help": "the folder of unpacked files, one subfolder per month"},
    "--output": {"help": "the folder to write to"},
    "--data": {"help": "the folder of Parquet tables"},
    "--inbox": {"help": "the folder where new Parquet files arrive"},
    "--month": {"help": "the release, as YYYY-MM"},
    "--source-url": {
        "help": f"the WebDAV folder of the months; its token is ${TOKEN_ENV_VAR}"
    },
    "--listing": {"help": "a Parquet table to take for the source's listing"},
    "--mirror": {"help": "a folder to list in place of the source"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the run time; now if not given",
    },
    "--days": {
        "type": int,
        "default": LOOK_BACK_DAYS,
        "help": "how far back a change counts",
    },
    "--connections": {
        "type": int,
        "default": MAX_CONNECTIONS,
        "help": "requests at a time",
    },
    "--refetch-stale": {
        "action": "store_true",
        "help": "replace cut or republished archives",
    },
    "--refuse-damaged": {
        "action": "store_true",
        "help": "stop at a month with a damaged archive",
    },
    "--encoding": {"default": ENCODING, "help": "the character set of the files"},
    "--cnpj": {"help": "an identifier"},
    "--uf": {"help": "a state"},
    "--cnae": {"help": "a principal activity"},
    "--municipio": {"help": "the name of a municipality"},
    "--limit": {"type": int, "default": DEFAULT_LIMIT, "help": "the page size"},
    "--offset": {"type": int, "default": 0, "help": "how many leads to skip"},
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--files": {
        "help": "the folder for the files that the query keeps; OUTPUT-files if not given"
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take at a time"},
}

# Each command maps to (handler, required arguments, optional arguments).
_DISCOVERY_OPTIONS = "--listing --mirror --as-of --days --connections --refetch-stale"
_COMMANDS = {
    "setup": (run_setup, "--warehouse", ""),
    "fetch": (run_fetch, "--source-url --landing", _DISCOVERY_OPTIONS),
    "extract": (run_extract, "--landing --month --output", ""),
    "load": (run_load, "--input --month --warehouse", "--encoding"),
    "refresh": (
        run_refresh,
        "--landing --warehouse",
        f"--source-url {_DISCOVERY_OPTIONS} --refuse-damaged",
    ),
    "recover": (
        run_recover,
        "--source-url --landing --warehouse",
        "--listing --mirror --as-of --days --connections",
    ),
    "backfill": (run_backfill, "--data --warehouse", ""),
    "merge": (run_merge, "--input --month --warehouse", "--encoding"),
    "compact": (run_compact, "--warehouse", "--month"),
    "unused": (run_unused, "--warehouse", ""),
    "search": (
        run_search,
        "--warehouse",
        "--month --cnpj --uf --cnae --municipio --limit --offset",
    ),
    "sql": (run_sql, "statement --warehouse", ""),
    "export": (run_export, "--warehouse --month --output", ""),
    "query": (run_query, "query --data --output", "--set --as-of --files"),
    "stream": (run_stream, "job --inbox --data --output", "--every --files-per-batch"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except InvalidSearch as error:
        raise SystemExit(str(error)) from None
    except IncompleteRelease as error:
        log.error("%s", error)
        return EXIT_INCOMPLETE


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="leadmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC))
    return parser


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse, or exit if it does not exist.

    Without this check, a mistyped path would be treated as an empty warehouse.
    """
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.history.exists():
        raise SystemExit(f"There is no warehouse in {warehouse.folder.uri}")
    return warehouse


def _create_share_client(args: Namespace) -> WebDavShare:
    return WebDavShare(args.source_url, os.environ.get(TOKEN_ENV_VAR), args.connections)


def _load_listing(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.listing and args.mirror:
        raise SystemExit("Give only one of --listing and --mirror")
    if args.listing:
        return spark.read.parquet(args.listing)
    if args.mirror:
        return build_mirror_listing(scan_landing_area(spark, args.mirror))
    if args.source_url:
        return _create_share_client(args).listing(spark)
    raise SystemExit("Give --source-url, --listing or --mirror")


def _fetch_missing_archives(listing: DataFrame, args: Namespace) -> bool:
    """Download missing archives, print outcome counts, and return True if none failed."""
    landed_df = scan_landing_area(listing.sparkSession, args.landing)
    months = find_changed_months(listing, args.as_of, args.days)
    plan = plan_downloads(listing, landed_df, months, args.refetch_stale)
    outcomes_df = fetch_archives(
        plan, listing, _create_share_client(args), args.landing
    )
    _print_json_rows(
        outcomes_df.groupBy(MONTH_COLUMN, "outcome")
        .count()
        .orderBy(MONTH_COLUMN, "outcome")
    )
    return outcomes_df.filter(col("outcome") == "failed").isEmpty()


def _print_json_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str))


def _print_load_reports(reports: Sequence[LoadReport]) -> None:
    for report in reports:
        print(json.dumps(asdict(report)))
