"""The command line: one command per job, for a scheduler or a person to call."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from trastienda.catalog import discover_queries
from trastienda.mining.summaries import store_customer_sketches
from trastienda.plans import sales_recovery
from trastienda.plans.catalog_load import load_catalog
from trastienda.plans.crosswalk import register_pos_codes
from trastienda.plans.customers import (
    rebuild_segment_history,
    refresh_customers,
    restate_unclassified_sales,
)
from trastienda.plans.dimension_updates import CHANGE_REQUESTS, update_dimensions
from trastienda.plans.erasure import PENDING_ERASURES, erase_customers
from trastienda.plans.inventory_load import load_inventory
from trastienda.plans.product_merges import merge_products
from trastienda.plans.refresh import refresh_all
from trastienda.plans.sales_catch_up import RUN_LOG, load_deliveries
from trastienda.plans.sales_changes import load_and_publish, rebuild_daily_summary
from trastienda.plans.sales_load import LoadReport, load_sales, load_sales_folder
from trastienda.plans.web_load import WEB_EVENTS, load_web_events
from trastienda.session import build_session
from trastienda.sources.ingest import to_feed_rows, ingest_folder
from trastienda.sources.parquet import read_path, read_table
from trastienda.sources.systems import CRM, POS, SOURCES, STOCK, WEB
from trastienda.streaming.customers import follow_customers
from trastienda.streaming.purchases import ORDER_LOG, follow_purchases
from trastienda.streaming.runner import Intake
from trastienda.streaming.sales import (
    COUNTED_SALES,
    follow_hourly_sales,
    follow_rejections,
    follow_sales,
)
from trastienda.streaming.stock import READING_LOG, follow_stock
from trastienda.streaming.visits import EVENT_LOG, SLOT_LOG, follow_visits
from trastienda.tables.star import CROSSWALK, PRODUCTS, SALES
from trastienda.warehouse import layout
from trastienda.warehouse.partitions import PERIODS
from trastienda.warehouse.setup import SEEDED_TABLES, set_up_warehouse
from trastienda.warehouse.store import (
    DEFAULT_HASH_BUCKETS,
    DEFAULT_PARTITION_PERIOD,
    Warehouse,
)

_SOURCES = {source.name: source for source in SOURCES}
_LOADERS = {
    POS: load_sales,
    CRM: refresh_customers,
    STOCK: load_inventory,
    WEB: load_web_events,
}
_STREAMS = {
    "sales": follow_sales,
    "hourly-sales": follow_hourly_sales,
    "rejections": follow_rejections,
    "customers": follow_customers,
    "purchases": follow_purchases,
    "visits": follow_visits,
    "stock": follow_stock,
}
_LOG_TABLES = (WEB_EVENTS, COUNTED_SALES, ORDER_LOG, READING_LOG, EVENT_LOG, SLOT_LOG)
_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    outcome = options.command(options)
    if isinstance(outcome, DataFrame):
        outcome.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif outcome is not None:
        print(outcome)


def setup(options: Namespace) -> None:
    """Create the tables and views, and seed the dimensions, calendar and watermarks."""
    spark = build_session()
    seeds = {table: read_table(spark, options.seeds, table) for table in SEEDED_TABLES}
    set_up_warehouse(
        spark,
        options.name,
        options.warehouse,
        seeds,
        options.period,
        options.hash_folders,
    )


def load(options: Namespace) -> LoadReport | int:
    """Load what one source has delivered past its watermark."""
    source = _SOURCES[options.source]
    if options.publish is not None and source is not POS:
        raise SystemExit(f"Only {POS.name} has a change feed to publish to")
    warehouse = _open_warehouse(options)
    if options.landed:
        feed = to_feed_rows(ingest_folder(warehouse, source, options.feed), source)
    else:
        feed = read_path(warehouse.spark, options.feed, source.feed)
    if options.publish is not None:
        return load_and_publish(warehouse, feed, options.publish, options.mark)
    return _LOADERS[source](warehouse, feed, options.mark)


def first_load(options: Namespace) -> LoadReport:
    """Load a folder of till CSV files, whatever their times."""
    return load_sales_folder(_open_warehouse(options), options.landing)


def refresh(options: Namespace) -> DataFrame:
    """Load all four sources and show control totals."""
    warehouse = _open_warehouse(options)
    feeds = {
        source: read_table(warehouse.spark, options.feeds, source.feed)
        for source in SOURCES
    }
    return refresh_all(warehouse, feeds)


def catch_up(options: Namespace) -> DataFrame:
    """Load a backlog of till deliveries in order and show the run log."""
    warehouse = _open_warehouse(options)
    load_deliveries(warehouse, read_path(warehouse.spark, options.feed, POS.feed))
    return warehouse.read(RUN_LOG).orderBy("lote", ascending=False)


def recover(options: Namespace) -> int:
    """Load late sales from behind the watermark and show how many there were."""
    warehouse = _open_warehouse(options)
    feed = read_path(warehouse.spark, options.feed, POS.feed)
    return sales_recovery.recover_late_sales(warehouse, feed, options.hours).count()


def reprocess(options: Namespace) -> DataFrame:
    """Retry the unhandled till errors and count the outcomes."""
    return (
        sales_recovery.reprocess_quarantine(_open_warehouse(options))
        .groupBy("resultado")
        .count()
    )


def map_codes(options: Namespace) -> None:
    """Add the till codes that the inventory feed reveals to the crosswalk."""
    warehouse = _open_warehouse(options)
    register_pos_codes(warehouse, read_path(warehouse.spark, options.feed, STOCK.feed))


def catalog(options: Namespace) -> DataFrame:
    """Insert, update and deactivate products and their codes, and count the outcomes."""
    warehouse = _open_warehouse(options)
    paths = (
        f"{options.delivery}/{table.name}.parquet" for table in (PRODUCTS, CROSSWALK)
    )
    outcomes = load_catalog(warehouse, *map(warehouse.spark.read.parquet, paths))
    return outcomes.groupBy("tabla", "resultado").count()


def change(options: Namespace) -> DataFrame:
    """Change single attributes of stores, products, mappings and calendar days."""
    warehouse = _open_warehouse(options)
    requests = read_path(warehouse.spark, options.requests, CHANGE_REQUESTS)
    return update_dimensions(warehouse, requests)


def merge_skus(options: Namespace) -> DataFrame:
    """Unify the products with the same description, or those of an approved list."""
    warehouse = _open_warehouse(options)
    approved = (
        warehouse.spark.read.parquet(options.approved) if options.approved else None
    )
    return merge_products(warehouse, approved)


def erase(options: Namespace) -> None:
    """Erase customers from the warehouse and the feeds, keeping their sales as anonymous ones."""
    warehouse = _open_warehouse(options)
    customers = read_path(warehouse.spark, options.customers, PENDING_ERASURES)
    erase_customers(warehouse, options.feeds, customers)


def restate(options: Namespace) -> int:
    """Give unclassified sales their segment from the CRM feed and show how many changed."""
    warehouse = _open_warehouse(options)
    versions = read_path(warehouse.spark, options.feed, CRM.feed)
    return restate_unclassified_sales(warehouse, versions).count()


def history(options: Namespace) -> None:
    """Rebuild the history of customer segments from all the CRM's versions."""
    warehouse = _open_warehouse(options)
    rebuild_segment_history(
        warehouse, read_path(warehouse.spark, options.feed, CRM.feed)
    )


def summarize(options: Namespace) -> None:
    """Rebuild the stored daily summary and the customer sketches from the fact table."""
    warehouse = _open_warehouse(options)
    rebuild_daily_summary(warehouse)
    store_customer_sketches(warehouse, warehouse.read(SALES))


def recluster(options: Namespace) -> None:
    """Rewrite the large tables and the streams' logs as few, sorted files."""
    layout.recluster(_open_warehouse(options), (*layout.LARGE_TABLES, *_LOG_TABLES))


def follow(options: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    job = _STREAMS[options.job]
    needed = 2 if job is follow_purchases else 1
    if len(options.landing) != needed:
        raise SystemExit(f"The job {options.job} follows {needed} landing folder(s)")
    intake = Intake(options.max_files, options.remember_days)
    running = job(
        _open_warehouse(options),
        *options.landing,
        options.progress,
        options.every,
        intake,
    )
    running.awaitTermination()


def query(options: Namespace) -> DataFrame | None:
    """Run a query on a data folder or warehouse, and show or write its result."""
    rows = discover_queries()[options.query](build_session(), options.folder)
    return rows.write.parquet(options.output) if options.output else rows


def queries(_: Namespace) -> str:
    """List the queries."""
    return "\n".join(
        f"{name}: {run.__doc__}" for name, run in discover_queries().items()
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    spark = build_session()
    folders = options.hash_folders
    return Warehouse(
        spark, options.warehouse, options.name, options.period, hash_folders=folders
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trastienda", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    target = ArgumentParser(add_help=False)
    target.add_argument("warehouse", help="the warehouse's location")
    target.add_argument("--name", help="its database in the catalog, for SQL users")
    target.add_argument(
        "--period",
        choices=PERIODS,
        default=DEFAULT_PARTITION_PERIOD,
        help="for a new warehouse",
    )
    target.add_argument(
        "--hash-folders", type=int, default=DEFAULT_HASH_BUCKETS, help="likewise"
    )

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(setup, target).add_argument(
        "seeds", help="a data folder with the dimensions and crosswalk"
    )
    loading = add(load, target)
    loading.add_argument("source", choices=_SOURCES)
    loading.add_argument("feed", help="a Parquet file or folder")
    loading.add_argument(
        "--landed", action="store_true", help="the feed is CSV or JSON files"
    )
    loading.add_argument(
        "--mark", type=datetime.fromisoformat, help="instead of the saved one"
    )
    loading.add_argument(
        "--publish", type=int, metavar="RUN", help="add to the change feed"
    )
    add(first_load, target).add_argument("landing")
    add(refresh, target).add_argument("feeds", help="a data folder with the four feeds")
    for command in (catch_up, map_codes, restate, history):
        add(command, target).add_argument("feed", help="a Parquet file or folder")
    add(catalog, target).add_argument(
        "delivery", help="a data folder with products and mappings"
    )
    add(change, target).add_argument(
        "requests", help="Parquet: tabla, id_fila, columna, valor"
    )
    add(merge_skus, target).add_argument(
        "--approved", help="Parquet: sku_unificado, sku_maestro"
    )
    erasing = add(erase, target)
    erasing.add_argument(
        "feeds", help="a data folder with the feeds, which are rewritten"
    )
    erasing.add_argument("customers", help="Parquet: id_cliente")
    recovering = add(recover, target)
    recovering.add_argument("feed", help="a Parquet file or folder")
    recovering.add_argument(
        "--hours",
        type=lambda text: timedelta(hours=float(text)),
        default=sales_recovery.DEFAULT_LOOKBACK,
        help="how far to look back",
    )
    for command in (reprocess, summarize, recluster):
        add(command, target)
    following = add(follow, target)
    following.add_argument("job", choices=_STREAMS)
    following.add_argument(
        "progress", help="the folder in which the job keeps its progress"
    )
    following.add_argument(
        "landing", nargs="+", help="for purchases: the web one, then the tills'"
    )
    following.add_argument("--every", help="an interval such as '1 minute'")
    following.add_argument(
        "--max-files", type=int, help="per micro-batch; the others wait"
    )
    following.add_argument(
        "--remember-days",
        type=int,
        default=Intake.remember_days,
        help="skip files older than this",
    )
    querying = add(query)
    querying.add_argument("query", choices=discover_queries(), metavar="query")
    querying.add_argument("folder")
    querying.add_argument("--output", help="a new folder to write the result to")
    add(queries)
    return parser
