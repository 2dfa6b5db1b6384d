"""Command-line interface: `backfill` and `attribute`, plus `list` and `run` for the built-in jobs."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from touchledger.delivery.backfill import Source, backfill
from touchledger.delivery.run import Run
from touchledger.delivery.sender import DeliveryOptions
from touchledger.delivery.transport import DryRunTransport, HttpTransport, Transport
from touchledger.operators.attribution import AttributionOptions, attributed_purchases
from touchledger.operators.events import Destination, InvalidOptionsError
from touchledger.operators.routing import WEB, WINDOW_DAYS
from touchledger.operators.touches import AD_SOURCES
from touchledger.plans.catalogue import discover_jobs
from touchledger.reports.delivery import rank_failure_reasons
from touchledger.session import build_session
from touchledger.sources.warehouse import ATTRIBUTION_TABLES, Warehouse

MAX_FAILURE_REASONS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0, or 1 if a backfill had failed batches. Exit with status 2 on invalid options."""
    parser = argparse.ArgumentParser(
        prog="touchledger", description="Purchase attribution and conversion backfill."
    )
    commands = parser.add_subparsers(required=True)
    _add_backfill_arguments(
        commands.add_parser(
            "backfill", help="send recent purchases as conversion events"
        )
    )
    _add_attribute_arguments(
        commands.add_parser(
            "attribute", help="credit repeat buyers' recent payments to ads"
        )
    )
    _add_run_arguments(
        commands.add_parser("run", help="run a ready-made job over a folder of tables")
    )
    commands.add_parser("list", help="name the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    args = parser.parse_args(argv)
    try:
        return args.command(args) or 0
    except InvalidOptionsError as error:
        parser.error(str(error))


def _add_backfill_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_backfill)
    add_arg = parser.add_argument
    bool_action = argparse.BooleanOptionalAction
    add_arg("--mode", required=True, choices=WINDOW_DAYS)
    add_arg("--pixel-id", help="the destination of web events")
    add_arg("--dataset-id", help="the destination of offline events")
    add_arg(
        "--folder",
        required=True,
        help="shared folder for the run's state; name it again to resume",
    )
    add_arg("--csv", help="a CSV file or folder; it wins over --sql")
    add_arg("--sql", help="a query that returns the purchases")
    add_arg(
        "--jdbc-file",
        type=Path,
        help="JSON file of Spark JDBC options, to run --sql in another database",
    )
    add_arg("--base-url", help="the address of the ad platform's API")
    add_arg("--token-file", type=Path, help="file that holds the access token")
    add_arg("--dry-run", action="store_true", help="do everything but post")
    add_arg("--api-version", default=Destination.api_version)
    add_arg("--upload-tag", default=Destination.upload_tag)
    add_arg(
        "--test",
        action=bool_action,
        default=True,
        help="mark web events as test events",
    )
    add_arg(
        "--strict",
        action=bool_action,
        default=True,
        help="require a click signal on web events",
    )
    add_arg(
        "--free-form-times",
        action=bool_action,
        default=Source.free_form_times,
        help="read English and relative times",
    )
    add_arg("--zone", default="UTC", help="the zone of times that have no offset")
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="count ages from this time instead of now",
    )
    add_arg("--batch-size", type=int, default=DeliveryOptions.batch_size)
    add_arg(
        "--pause",
        type=float,
        default=DeliveryOptions.pause_s,
        help="seconds between posts, over all senders",
    )
    add_arg("--senders", type=int, default=DeliveryOptions.senders)
    add_arg(
        "--timeout",
        type=float,
        default=HttpTransport.timeout_s,
        help="seconds to wait for a reply",
    )


def _run_backfill(args: argparse.Namespace) -> int:
    namespace = args.pixel_id if args.mode == WEB else args.dataset_id
    destination = Destination(
        args.mode, namespace, args.strict, args.test, args.api_version, args.upload_tag
    )
    jdbc_options = json.loads(args.jdbc_file.read_text()) if args.jdbc_file else None
    source = Source(args.csv, args.sql, jdbc_options, args.zone, args.free_form_times)
    delivery = DeliveryOptions(
        _transport(args), args.batch_size, args.pause, args.senders
    )
    run = backfill(
        build_session(), source, destination, delivery, args.folder, args.as_of
    )
    summary = run.finish()
    print(json.dumps(summary, indent=2))
    if summary["success"]:
        return 0
    _print_failures(run, getattr(delivery.transport, "access_token", None))
    return 1


def _print_failures(run: Run, token: str | None) -> None:
    """Print the top failure reasons to stderr, redacting the token in case a response echoed it in escaped form."""
    reasons = (
        rank_failure_reasons(run.ledger())
        .orderBy("place")
        .take(MAX_FAILURE_REASONS + 1)
    )
    for row in reasons[:MAX_FAILURE_REASONS]:
        codes = "".join(
            f", {name} {row[name]}"
            for name in ("status", "error_code")
            if row[name] is not None
        )
        reason = row.reason or "no reason given"
        reason = reason.replace(token, "[token]") if token else reason
        counts = f"{row.failed_events} events in {row.failed_batches} batches failed"
        print(f"{counts} ({row.failure_kind}{codes}): {reason}", file=sys.stderr)
    if len(reasons) > MAX_FAILURE_REASONS:
        print(f"More reasons are in {run.folder}/ledger.", file=sys.stderr)


def _transport(args: argparse.Namespace) -> Transport:
    if args.dry_run:
        return DryRunTransport()
    token = args.token_file.read_text().strip() if args.token_file else None
    if not (args.base_url and token):
        raise InvalidOptionsError(
            "transport",
            "give --base-url and a --token-file with a token in it, or --dry-run",
        )
    return HttpTransport(args.base_url, token, args.timeout)


def _add_attribute_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_attribution)
    add_arg = parser.add_argument
    add_arg(
        "--data-dir",
        help="folder with each table as <name>.parquet; without it, tables come from the catalog",
    )
    add_arg(
        "--table",
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="another path or table for one name",
    )
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="now on the warehouse's clock (default: now in UTC)",
    )
    add_arg("--days", type=int, default=AttributionOptions.days)
    add_arg("--platform", default=AttributionOptions.platform)
    add_arg("--min-orders", type=int, default=AttributionOptions.min_orders)
    add_arg("--ad-source", choices=AD_SOURCES, default=AttributionOptions.ad_source)
    add_arg("--channel", help="keep only this ad channel")
    add_arg(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )


def _run_attribution(args: argparse.Namespace) -> None:
    locations = {
        name: f"{args.data_dir}/{name}.parquet" if args.data_dir else name
        for name in ATTRIBUTION_TABLES
    }
    for name, _, location in (override.partition("=") for override in args.table):
        if name not in locations or not location:
            raise InvalidOptionsError(
                "table",
                f"--table takes NAME=LOCATION, where NAME is one of {', '.join(locations)}",
            )
        locations[name] = location
    as_of = args.as_of or datetime.now(UTC)
    options = AttributionOptions(
        as_of, args.days, args.platform, args.min_orders, args.ad_source, args.channel
    )
    _write_or_show(
        attributed_purchases(Warehouse(build_session(), locations), options),
        args.output,
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_job)
    add_arg = parser.add_argument
    add_arg(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="one of the names that `list` prints",
    )
    add_arg(
        "--data-dir", required=True, help="folder with each table as <name>.parquet"
    )
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="for jobs that depend on the current time",
    )
    add_arg("--folder", help="for jobs that store a table, an export or a model")
    add_arg(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )


def _run_job(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = {
        name: value for name in ("as_of", "folder") if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise InvalidOptionsError(
            name, f"{args.job} takes no --{name.replace('_', '-')}"
        )
    _write_or_show(job(build_session(), args.data_dir, **options), args.output)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:31} {job.__doc__.splitlines()[0]}")


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()
