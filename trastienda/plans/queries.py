"""Entry points that run the load jobs and their individual steps against a data folder.

Each job writes to a working copy of the tables and returns its output. The folder is not modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get_json_object,
    isnull,
    lit,
    zeroifnull,
)

from trastienda.functions import money
from trastienda.functions.records import to_json_record, unmapped_product_reason
from trastienda.functions.retail import content_hash
from trastienda.functions.times import day_of, timestamp_literal
from trastienda.operators.ordering import add_row_numbers
from trastienda.operators.routing import extract_after_watermark, rejected
from trastienda.plans import (
    crosswalk,
    customers,
    product_merges,
    sales_changes,
    sales_load,
    sales_recovery,
    sales_transform,
    web_load,
)
from trastienda.plans.inventory_load import load_inventory
from trastienda.plans.refresh import refresh_all
from trastienda.plans.restart_drill import simulate_restarts, summarize_sales_load
from trastienda.plans.sales_catch_up import (
    RUN_LOG,
    compute_delivery_watermarks,
    load_deliveries,
)
from trastienda.plans.sales_transform import (
    UPDATABLE_COLUMNS,
    check_sales,
    first_arrivals_after,
)
from trastienda.reports.sales import sales_by_store
from trastienda.scratch import staging
from trastienda.session import run_concurrently
from trastienda.sources.csv_files import parse_pos_files
from trastienda.sources.landing import filter_files_by_source
from trastienda.sources.parquet import read_table, read_tables
from trastienda.sources.systems import POS, SOURCES
from trastienda.tables.declaration import MONEY
from trastienda.tables.feeds import (
    CRM_FEED,
    INVENTORY_FEED,
    LANDED_FILES,
    POS_FEED,
    WEB_FEED,
)
from trastienda.tables.star import (
    CROSSWALK,
    CUSTOMERS,
    ERRORS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
    WATERMARKS,
)
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.setup import register_catalog_objects, create_working_copy
from trastienda.warehouse.watermarks import progress

_SALES_LOAD_TABLES = (SALES, CROSSWALK, STORES, CUSTOMERS, ERRORS, WATERMARKS)
_SALE_LINEAGE_COLUMNS = ("canal_venta", "fuente", "dedup_hash", "carga_timestamp")


def pos_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load POS records after the watermark and return the fact table."""
    warehouse = create_working_copy(spark, folder, *_SALES_LOAD_TABLES)
    sales_load.load_sales(warehouse, read_table(spark, folder, POS_FEED))
    return warehouse.read(SALES).drop("carga_timestamp")


def run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load new POS records and return the load metrics and the resulting fact table row count."""
    warehouse = create_working_copy(spark, folder, *_SALES_LOAD_TABLES)
    report = sales_load.load_sales(warehouse, read_table(spark, folder, POS_FEED))
    return warehouse.read(SALES).agg(
        lit(report.extracted).cast("bigint").alias("extraidos"),
        lit(report.loaded).cast("bigint").alias("cargados"),
        lit(report.rejected).cast("bigint").alias("errores"),
        lit(report.duplicates).cast("bigint").alias("duplicados"),
        timestamp_literal(report.watermark).alias("nuevo_watermark"),
        count("*").alias("filas_ventas"),
    )


def pos_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load from the landed POS files and return the fact table."""
    warehouse = create_working_copy(spark, folder, CROSSWALK, STORES, CUSTOMERS)
    files_df = filter_files_by_source(read_table(spark, folder, LANDED_FILES), POS)
    sales_load.load_sales_lines(warehouse, parse_pos_files(files_df))
    return warehouse.read(SALES).drop(*_SALE_LINEAGE_COLUMNS)


def pos_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return warehouse totals after interrupting and restarting the sales load twice."""
    warehouse = create_working_copy(spark, folder, *_SALES_LOAD_TABLES)
    simulate_restarts(warehouse, read_table(spark, folder, POS_FEED))
    return summarize_sales_load(warehouse)


def pos_successive_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries in order, carrying the watermark forward, and return the run log."""
    warehouse = create_working_copy(spark, folder, *_SALES_LOAD_TABLES)
    load_deliveries(warehouse, read_table(spark, folder, POS_FEED))
    return warehouse.read(RUN_LOG)


def upsert_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the upsert step of the load for new sales and return the fact table."""
    warehouse = create_working_copy(spark, folder, SALES)
    with staging(spark) as stage:
        sales_df = sales_load.stage_sales(conform_sales(spark, folder), stage)
        warehouse.upsert(SALES, sales_df, UPDATABLE_COLUMNS)
    return warehouse.read(SALES).drop(*_SALE_LINEAGE_COLUMNS)


def upsert_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new sales and return the change feed, with before and after values."""
    warehouse = create_working_copy(spark, folder, SALES, CUSTOMERS)
    with staging(spark) as stage:
        sales_df = sales_load.stage_sales(conform_sales(spark, folder), stage)
        changes_df = sales_changes.upsert_and_publish(warehouse, sales_df, batch_id=1)
    return changes_df.drop("id_carga", "id_tienda")


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new sales and return the refreshed rows of the materialized daily summary."""
    warehouse = create_working_copy(spark, folder, SALES)
    # The summary does not use segments, so conform the sales against an empty customer dimension.
    facts_df = sales_transform.conform_sales(
        _read_new_sales(spark, folder), warehouse.read(CUSTOMERS)
    )
    with staging(spark) as stage:
        sales_df, _ = run_concurrently(
            spark,
            lambda: sales_load.stage_sales(facts_df, stage),
            lambda: sales_changes.rebuild_daily_summary(warehouse),
        )
        with warehouse.compare(SALES, sales_df, UPDATABLE_COLUMNS) as changes_df:
            warehouse.apply(SALES, changes_df)
            return sales_changes.refresh_daily_summary(warehouse, changes_df)


def recover_late_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late-arriving sales inserted by a 72-hour lookback from the watermark."""
    warehouse = create_working_copy(
        spark, folder, SALES, CROSSWALK, STORES, CUSTOMERS, WATERMARKS
    )
    inserted_df = sales_recovery.recover_late_sales(
        warehouse, read_table(spark, folder, POS_FEED)
    )
    leading_columns = ["id_venta", "lote", "fecha_venta", "created_at"]
    return inserted_df.select(
        *leading_columns, "id_tienda", "id_cliente", "id_producto", *UPDATABLE_COLUMNS
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many sales the watermark would skip and the lookback days to recover them."""
    raw_df, crosswalk_df, stores_df, sales_df = read_tables(
        spark, folder, POS_FEED, CROSSWALK, STORES, SALES
    )
    watermarks_df = compute_delivery_watermarks(raw_df, POS.first_mark)
    return sales_recovery.profile_late_arrivals(
        check_sales(raw_df, crosswalk_df, stores_df), watermarks_df, sales_df
    )


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Retry unresolved POS errors against the current crosswalk and return each outcome."""
    warehouse = create_working_copy(
        spark, folder, SALES, CROSSWALK, STORES, CUSTOMERS, ERRORS
    )
    return sales_recovery.reprocess_quarantine(warehouse)


def quarantine_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid new POS records and return the rows added to the error table."""
    warehouse = create_working_copy(spark, folder, ERRORS)
    quarantine(warehouse, POS, split_rejected(spark, folder))
    new_errors_df = warehouse.read(ERRORS).filter(
        col("id_error") > _max_error_id(spark, folder)
    )
    arrival_seq = get_json_object("registro_json", "$.seq").cast("bigint").alias("seq")
    return new_errors_df.select(arrival_seq, "*").drop("error_timestamp")


def refresh_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply CRM versions after the watermark and return the customer dimension."""
    warehouse = create_working_copy(spark, folder, CUSTOMERS, WATERMARKS)
    customers.refresh_customers(warehouse, read_table(spark, folder, CRM_FEED))
    return warehouse.read(CUSTOMERS).drop("ultima_actualizacion")


def stub_unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Add placeholders for customers found only in sales and return the customer dimension."""
    warehouse = create_working_copy(spark, folder, CUSTOMERS)
    sales_df, raw_df = read_tables(spark, folder, SALES, POS_FEED)
    customers.stub_customers(
        warehouse, sales_df.select("id_cliente").union(raw_df.select("id_cliente"))
    )
    return warehouse.read(CUSTOMERS).drop("ultima_actualizacion")


def restate_unclassified_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill unclassified sales with late-arriving CRM segments and return the restated rows."""
    warehouse = create_working_copy(spark, folder, SALES)
    restated_df = customers.restate_unclassified_sales(
        warehouse, read_table(spark, folder, CRM_FEED)
    )
    return restated_df.select(
        "id_venta", "fecha_venta", "id_cliente", "segmento_anterior", "segmento_cliente"
    )


def customer_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return each customer's segment history, with validity periods."""
    warehouse = create_working_copy(spark, folder)
    customers.rebuild_segment_history(warehouse, read_table(spark, folder, CRM_FEED))
    return warehouse.read(customers.SEGMENT_HISTORY)


def load_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert inventory responses after the watermark and return the stock snapshots."""
    warehouse = create_working_copy(spark, folder, INVENTORY, CROSSWALK, WATERMARKS)
    load_inventory(warehouse, read_table(spark, folder, INVENTORY_FEED))
    return warehouse.read(INVENTORY)


def register_sku_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Register the POS codes found in the inventory feed and return the crosswalk."""
    warehouse = create_working_copy(spark, folder, CROSSWALK)
    crosswalk.register_pos_codes(warehouse, read_table(spark, folder, INVENTORY_FEED))
    return warehouse.read(CROSSWALK).drop("fecha_creacion")


def merge_duplicate_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Merge products with the same description and return each product's master SKU and totals."""
    warehouse = create_working_copy(
        spark, folder, PRODUCTS, CROSSWALK, SALES, INVENTORY
    )
    return product_merges.product_totals(
        warehouse, product_merges.merge_products(warehouse)
    )


def load_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load web events after the watermark and return the event table."""
    warehouse = create_working_copy(spark, folder, WATERMARKS)
    web_load.load_web_events(warehouse, read_table(spark, folder, WEB_FEED))
    events_df = warehouse.read(web_load.WEB_EVENTS)
    return events_df.withColumn("num_items", array_size("items")).drop("items")


def warehouse_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load all four sources and return the control totals."""
    warehouse = create_working_copy(
        spark, folder, *_SALES_LOAD_TABLES, INVENTORY, named=True
    )
    feeds = {source: read_table(spark, folder, source.feed) for source in SOURCES}
    totals_df = refresh_all(warehouse, feeds)
    register_catalog_objects(warehouse)
    return totals_df


def store_revenue_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per store name directly from new POS records, without writing any tables."""
    return sales_by_store(
        _read_new_sales(spark, folder), read_table(spark, folder, STORES)
    )


def pos_load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts and new watermark that loading the new POS records would produce."""
    return sales_transform.summarize(
        _read_checked_increment(spark, folder), POS.first_mark
    )


def pos_row_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each POS record as skipped, rejected, loaded or duplicate in a dry run."""
    checked_df = check_sales(*read_tables(spark, folder, POS_FEED, CROSSWALK, STORES))
    return sales_transform.classify_row_outcomes(checked_df, POS.first_mark)


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return POS records that are later than the watermark or have no valid timestamp."""
    return extract_after_watermark(
        read_table(spark, folder, POS_FEED), POS.time(), POS.first_mark
    )


def next_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of new POS records and the next watermark."""
    return progress(extract_incremental(spark, folder), POS, POS.first_mark)


def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each POS record with the first row-level business rule it violates, if any."""
    validated_df = sales_transform.validate_sales(read_table(spark, folder, POS_FEED))
    return validated_df.select(
        "seq", "id_venta", isnull("error").alias("es_valida"), "error"
    )


def split_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected new POS records in raw form, with the rejection reason."""
    return rejected(_read_checked_increment(spark, folder), POS_FEED.columns)


def dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate new POS records, keeping the first valid record of each sale in raw form."""
    return _read_new_sales(spark, folder).select(POS_FEED.columns)


def conform_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Conform new sales to the fact table schema."""
    customers_df = read_table(spark, folder, CUSTOMERS)
    return sales_transform.conform_sales(_read_new_sales(spark, folder), customers_df)


def map_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return each POS record's unified SKU and product name, or null if its code is unmapped."""
    raw_df, crosswalk_df, products_df = read_tables(
        spark, folder, POS_FEED, CROSSWALK, PRODUCTS
    )
    enriched_df = crosswalk.map_sku(raw_df, crosswalk_df).join(
        products_df, "sku_unificado", "left"
    )
    return enriched_df.select("seq", "id_producto", "sku_unificado", "nombre")


def error_message(spark: SparkSession, folder: str) -> DataFrame:
    """Return POS records with an unmapped product code and an error message naming the code."""
    raw_df, crosswalk_df = read_tables(spark, folder, POS_FEED, CROSSWALK)
    unmapped_df = crosswalk.map_sku(raw_df, crosswalk_df).filter(
        col("sku_unificado").isNull()
    )
    return unmapped_df.select(
        "seq", "id_producto", unmapped_product_reason().alias("error")
    )


def lookup_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the customer segment for each POS record."""
    segmented_df = sales_transform.add_segment(
        *read_tables(spark, folder, POS_FEED, CUSTOMERS)
    )
    return segmented_df.select("seq", "id_cliente", "segmento_cliente")


def sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each POS record's sale date, or null if its timestamp is malformed."""
    raw_df = read_table(spark, folder, POS_FEED)
    return raw_df.select("seq", "created_at", day_of(POS.time()).alias("fecha_venta"))


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each POS record's line total, or null if it overflows the fact table column."""
    total = money.line_total().try_cast(MONEY).alias("total_venta")
    return read_table(spark, folder, POS_FEED).select(
        "seq", "cantidad", "precio_unitario", total
    )


def dedup_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the content hash of each stored sale."""
    return read_table(spark, folder, SALES).select(
        "id_venta", content_hash().alias("dedup_hash")
    )


def record_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each POS record to JSON in the format used by the error table."""
    raw_df = read_table(spark, folder, POS_FEED)
    return raw_df.select("seq", to_json_record(raw_df.columns).alias("registro_json"))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign IDs to rejected new POS records in arrival order, after the highest stored ID."""
    errors_df = split_rejected(spark, folder).select("seq", "error")
    return add_row_numbers(
        errors_df, "id_error", ["seq"], after=_max_error_id(spark, folder)
    )


def _read_checked_increment(spark: SparkSession, folder: str) -> DataFrame:
    lookup_dfs = read_tables(spark, folder, CROSSWALK, STORES)
    return check_sales(extract_incremental(spark, folder), *lookup_dfs)


def _read_new_sales(spark: SparkSession, folder: str) -> DataFrame:
    checked_df = check_sales(*read_tables(spark, folder, POS_FEED, CROSSWALK, STORES))
    return first_arrivals_after(checked_df, POS.first_mark)


def _max_error_id(spark: SparkSession, folder: str) -> Column:
    return read_table(spark, folder, ERRORS).agg(zeroifnull(F.max("id_error"))).scalar()
