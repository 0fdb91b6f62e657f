"""Run data lake jobs. Table and source locations are read from the settings file."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storelake.functions.times import day_of
from storelake.lake import FACT_TABLE, LAYERS, SALES_TABLE, Lake
from storelake.plans import (
    erasure,
    history,
    ledger,
    orders,
    retention,
    star,
    withdrawal,
)
from storelake.plans.bronze import bronze_report
from storelake.plans.refresh import refresh_incremental, refresh
from storelake.plans.silver import build_silver_report
from storelake.quality import validation
from storelake.quality.audit import audit_gold
from storelake.reports import REPORTS, ReportInputs, publish_report
from storelake.runtime import build_session
from storelake.settings import Settings, Sources, load_settings
from storelake.sources.feeds import Feed
from storelake.sources.messages import decode_messages
from storelake.streaming import day_close, devices, incidents, landing, matching, sales
from storelake.tables.compaction import compact
from storelake.tables.layout import profile_layout
from storelake.tables.table import Table

logger = logging.getLogger(__name__)

# Maps each stream name to its job function and required inputs.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], Sequence[str]]] = {
    "land-sales": (landing.land_sales_messages, ["messages"]),
    "land-devices": (landing.land_device_files, ["files"]),
    "unique-orders": (sales.deduplicate_order_stream, ["messages"]),
    "daily-sales": (sales.track_daily_sales, ["facts"]),
    "live-matches": (matching.match_live_feeds, ["sales", "readings"]),
    "closed-days": (day_close.close_days, ["messages"]),
    "device-status": (devices.track_device_status, ["readings"]),
    "anomaly-windows": (devices.track_anomaly_windows, ["readings"]),
    "incidents": (incidents.track_incidents, ["readings"]),
}

# Tables must outlive the process, so the CLI uses Spark's persistent Hive catalog.
_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("storelake").setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings)
    except (OSError, ValueError) as error:
        raise SystemExit(f"storelake: {error}") from error
    spark = build_session(conf={**_CATALOG_CONFIG, **settings.spark})
    args.run(Lake(spark, settings.lake, settings.rules), settings, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storelake", description=__doc__)
    parser.add_argument("--settings", default="lake.toml", help="default: %(default)s")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh).add_argument(
        "--layer", action="append", choices=LAYERS
    )
    add_command("catch-up", _load_incremental).add_argument(
        "--restatements",
        metavar="TABLE",
        help="gold table for the figures that this moves",
    )
    add_command("expire", _expire_loads)
    add_command("erase", _erase_customers).add_argument(
        "requests", help="Parquet path with a customerid column"
    )
    add_command("land-days", _land_days).add_argument(
        "last_day", type=date.fromisoformat
    )
    add_command("check", _check).add_argument("layer", choices=LAYERS)
    add_command("upsert-orders", _upsert_orders)
    add_command("validate", _validate).add_argument(
        "--lines", help="Parquet archive of CSV lines"
    )

    report = add_command("report", _report)
    report.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    report.add_argument(
        "--first-day", type=date.fromisoformat, help="first day to predict"
    )
    report.add_argument(
        "--as-of", type=datetime.fromisoformat, help="until when rows are due"
    )

    withdraw = add_command("withdraw", _roll_back_loads)
    withdraw.add_argument("--days", nargs="+", default=[], type=date.fromisoformat)
    withdraw.add_argument("--files", nargs="+", default=[])

    load_star = add_command("load-star", _load_star)
    load_star.add_argument("name", help="names the load; a name is loaded once")
    load_star.add_argument(
        "--facts", help="Parquet path of fact rows; default: the fact table"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running, with a batch as often as '1 minute'"
    )
    stream.add_argument(
        "--facts", help="folder in which fact rows arrive, for daily-sales"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("archive", help="Parquet path of the old export")
    backfill.add_argument(
        "--reload", nargs="+", default=[], type=_parse_month, metavar="YYYY-MM"
    )

    for name, handler in {
        "compact": _compact,
        "profile": _profile,
        "preview": _preview,
    }.items():
        table_parser = add_command(name, handler)
        table_parser.add_argument("layer", choices=LAYERS)
        table_parser.add_argument("tables", nargs="+", metavar="TABLE")
    subparsers.choices["preview"].add_argument("--rows", type=int, default=10)
    return parser


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _get_sources(settings: Settings) -> Sources:
    if settings.sources is None:
        raise SystemExit("storelake: this command needs [sources] in the settings")
    return settings.sources


def _get_tables(lake: Lake, args: argparse.Namespace) -> list[Table]:
    return [lake.table(args.layer, name) for name in args.tables]


def _show_rows(df: DataFrame, num_rows: int = _MAX_DISPLAY_ROWS) -> None:
    df.show(num_rows, truncate=False)


def _refresh(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Rebuild the selected layers (all by default)."""
    layers = args.layer or LAYERS
    refresh(lake, _get_sources(settings) if "bronze" in layers else None, layers)


def _load_incremental(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Ingest new data and merge it into the silver and gold tables."""
    refresh_incremental(
        lake, settings.sources, args.restatements and lake.gold(args.restatements)
    )


def _expire_loads(lake: Lake, *_: object) -> None:
    """Delete the bronze loads dated before keep_loads_from."""
    retention.expire_loads(lake)


def _erase_customers(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Remove the IDs of customers who requested erasure from all tables."""
    erasure.erase_customers(lake, Feed(args.requests).read(lake.spark))


def _roll_back_loads(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Roll back daily broker loads and device file loads in all layers."""
    withdrawal.withdraw_loads(lake, args.days, args.files)


def _land_days(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Batch-load complete broker days through last_day with a ledger, instead of streaming."""
    messages = _get_sources(settings).sales_messages.read(lake.spark)
    ledger.land_broker_days(
        lake, messages.filter(day_of("enqueued_at") <= args.last_day)
    )


def _load_star(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Load fact rows into the star schema."""
    facts = (
        Feed(args.facts).read(lake.spark)
        if args.facts
        else lake.silver(FACT_TABLE).read()
    )
    star.load_star(lake, facts, args.name)


def _check(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Print a layer's load report; for gold, fail if a table does not reconcile with the facts."""
    if args.layer != "gold":
        _show_rows(
            bronze_report(lake) if args.layer == "bronze" else build_silver_report(lake)
        )
    elif mismatches := audit_gold(lake).filter("NOT agrees").collect():
        raise SystemExit(
            "\n".join(
                ["storelake: gold disagrees with the facts", *map(str, mismatches)]
            )
        )


def _upsert_orders(lake: Lake, settings: Settings, _: argparse.Namespace) -> None:
    """Upsert broker messages into the current orders table."""
    if not lake.silver(orders.CURRENT_ORDERS_TABLE).recover().has_rows():
        orders.initialize_current_orders(lake, lake.bronze(SALES_TABLE).read())
    orders.upsert_messages(lake, _get_sources(settings).sales_messages.read(lake.spark))


def _validate(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Quarantine invalid broker messages, and invalid CSV lines if an archive is given."""
    validation.validate_messages(
        lake, _get_sources(settings).sales_messages.read(lake.spark)
    )
    if args.lines:
        validation.validate_lines(lake, Feed(args.lines).read(lake.spark))


def _report(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Publish reports and model results as gold tables."""
    inputs = ReportInputs(lake, settings.sources, args.first_day, args.as_of)
    for name in args.names:
        logger.info("published %s", publish_report(name, inputs))


def _stream(lake: Lake, settings: Settings, args: argparse.Namespace) -> None:
    """Process a stream's backlog and stop, or keep it running at a trigger interval."""
    job, required_inputs = STREAMS[args.name]
    if "facts" in required_inputs and not args.facts:
        raise SystemExit(f"storelake: {args.name} needs --facts")
    inputs = {
        "files": lambda: _get_sources(settings).device_files,
        "readings": lambda: inputs["files"]().stream(lake.spark),
        "messages": lambda: _get_sources(settings).sales_messages.stream(lake.spark),
        "sales": lambda: decode_messages(inputs["messages"]()),
        "facts": lambda: Feed(args.facts).stream(lake.spark),
    }
    job(
        lake, *[inputs[name]() for name in required_inputs], args.interval
    ).awaitTermination()


def _backfill(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Load the current facts and a legacy export into the history table."""
    history.load_current_facts(lake, lake.silver(FACT_TABLE).read())
    history.backfill_archive(lake, Feed(args.archive).read(lake.spark), args.reload)


def _compact(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Compact each table's small files into larger ones."""
    for table in _get_tables(lake, args):
        compact(table, lake.settings.target_file_bytes)


def _profile(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Print the row count, file count and size in bytes of each table's largest partitions."""
    for table in _get_tables(lake, args):
        print(table)
        _show_rows(profile_layout(table).orderBy("size_bytes", ascending=False))


def _preview(lake: Lake, _: Settings, args: argparse.Namespace) -> None:
    """Print the first few rows of each table."""
    for table in _get_tables(lake, args):
        print(table)
        _show_rows(table.read(), args.rows)
