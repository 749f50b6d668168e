"""Tests for the customer, inventory and web event loads, and for the refresh of all sources."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.frames import list_data_files, make_df, values
from tests.support.shop import make_sale, make_pos_feed
from tests.support.stops import run_with_restarts
from trastienda.catalog import load_reference_sql
from trastienda.plans import queries
from trastienda.plans.crosswalk import register_pos_codes
from trastienda.plans.customers import refresh_customers, restate_unclassified_sales
from trastienda.plans.inventory_load import load_inventory
from trastienda.plans.refresh import control_totals, refresh_all
from trastienda.plans.sales_load import load_sales
from trastienda.plans.web_load import WEB_EVENTS, load_web_events
from trastienda.reports.inventory import low_stock
from trastienda.sources.parquet import read_path, read_table
from trastienda.sources.systems import CRM, SOURCES, STOCK, WEB
from trastienda.tables.feeds import CRM_FEED, INVENTORY_FEED, POS_FEED, WEB_FEED
from trastienda.tables.star import (
    CROSSWALK,
    CUSTOMERS,
    ERRORS,
    INVENTORY,
    PRODUCTS,
    SALES,
    WATERMARKS,
)
from trastienda.warehouse.setup import (
    SEEDED_TABLES,
    register_catalog_objects,
    create_working_copy,
)
from trastienda.warehouse.watermarks import read_watermark

EVENING_TIME = datetime(2025, 1, 15, 18)


def get_rejection_reasons(warehouse) -> list[tuple[str, str]]:
    return values(warehouse.read(ERRORS), "fuente", "error_descripcion")


def test_customer_refresh_upserts_latest_valid_version(spark, warehouse):
    seeded_at = warehouse.clock()
    refreshed_at = datetime(2025, 2, 1)
    warehouse.clock = lambda: refreshed_at
    feed = make_df(
        spark,
        CRM_FEED,
        (1, 2341, "Newer", None, None, date(2025, 1, 11)),
        (2, 2341, "Older", None, "vip", date(2025, 1, 10)),
        (3, 1523, "At the mark", None, "vip", date(2025, 1, 8)),
        (4, 4567, "Invalid", None, "oro", date(2025, 1, 12)),
        (5, 7, "New", None, "nuevo", date(2025, 1, 9)),
        (6, 7, "Undated", None, "vip", None),
    )
    assert refresh_customers(warehouse, feed) == 5

    columns = ("id_cliente", "nombre", "segmento", "ultima_actualizacion")
    assert values(warehouse.read(CUSTOMERS), *columns) == [
        (7, "New", "nuevo", refreshed_at),
        (1523, None, "regular", seeded_at),
        (2341, "Newer", None, refreshed_at),
        (4567, None, "vip", seeded_at),
    ]
    assert get_rejection_reasons(warehouse) == [
        ("crm", "fecha_actualizacion es nula"),
        ("crm", "segmento invalido"),
    ]
    assert read_watermark(warehouse, CRM) == datetime(2025, 1, 12)


def test_restatement_updates_only_segment_of_unclassified_sales(spark, warehouse):
    load_sales(
        warehouse,
        make_pos_feed(
            spark, make_sale(1, customer=7), make_sale(2), make_sale(3, customer=None)
        ),
    )
    first, *others = (
        row.asDict() for row in warehouse.read(SALES).orderBy("id_venta").collect()
    )
    day = date(2025, 2, 1)
    feed = make_df(
        spark, CRM_FEED, (1, 7, "", "", "vip", day), (2, 2341, "", "", "vip", day)
    )

    assert values(restate_unclassified_sales(warehouse, feed), "id_venta") == [1]

    after = [
        row.asDict() for row in warehouse.read(SALES).orderBy("id_venta").collect()
    ]
    assert after == [first | {"segmento_cliente": "vip"}, *others]
    assert restate_unclassified_sales(warehouse, feed).isEmpty()


def test_later_stock_count_replaces_daily_snapshot_and_preserves_id(spark, warehouse):
    noon = (
        1,
        datetime(2025, 1, 15, 12),
        "success",
        [("INV_1", None, "A", 150, 20, None)],
    )
    entries = [
        ("INV_1", "A", 29),
        ("INV_2", "A", 30),
        ("INV_3", "A", -1),
        ("INV_9", "A", 1),
    ]
    evening = (
        2,
        EVENING_TIME,
        "success",
        [(code, None, loc, stock, 20, None) for code, loc, stock in entries],
    )
    failed = (3, datetime(2025, 1, 16), "error", noon[-1])

    load_inventory(warehouse, make_df(spark, INVENTORY_FEED, noon))
    load_inventory(warehouse, make_df(spark, INVENTORY_FEED, noon, evening, failed))

    snapshots = warehouse.read(INVENTORY)
    products = warehouse.read(PRODUCTS)
    assert values(snapshots, "id_inventario", "stock") == [(1, 29), (2, 30)]
    assert values(low_stock(snapshots, products)) == [("Camiseta", "A", 29, 20, 9)]
    assert low_stock(snapshots, products, factor=Decimal(2)).count() == 2
    assert low_stock(snapshots, products, day=date(2025, 1, 16)).isEmpty()
    assert get_rejection_reasons(warehouse) == [
        ("inventario", "Producto INV_9 no encontrado en mapeo"),
        ("inventario", "stock negativo"),
    ]
    assert read_watermark(warehouse, STOCK) == datetime(2025, 1, 16)


def test_new_pos_codes_are_registered_once_in_arrival_order(spark, warehouse):
    code_pairs = [
        ("INV_2", "Z"),
        ("INV_1", "POS_SKU_456"),
        ("INV_3", "A"),
        ("INV_1", "Z"),
    ]
    entries = [(*codes, None, None, None, None) for codes in code_pairs]
    responses = make_df(spark, INVENTORY_FEED, (1, None, "success", entries))
    for _ in range(2):
        register_pos_codes(warehouse, responses)
        assert values(warehouse.read(CROSSWALK))[8:] == [
            (9, "pos", "Z", "PROD_002", True, warehouse.clock()),
            (10, "pos", "A", "PROD_003", True, warehouse.clock()),
        ]


def test_web_load_deduplicates_valid_events_but_not_rejected_ones(spark, warehouse):
    def make_purchase(*codes):
        items = [(code, 1, None) for code in codes]
        return {
            "event_type": "purchase",
            "ts": EVENING_TIME,
            "session_id": "s",
            "items": items,
        }

    null_ts = {"event_type": "page_view", "session_id": "s"}
    events = [
        make_purchase("a", "b"),
        make_purchase("a", "b"),
        make_purchase("b", "a"),
        null_ts,
        null_ts,
    ]
    for _ in range(2):
        load_web_events(
            warehouse, make_df(spark, WEB_FEED, *events), mark=WEB.first_mark
        )
        assert values(warehouse.read(WEB_EVENTS), "items.product_id") == [
            ["a", "b"],
            ["b", "a"],
        ]
        assert get_rejection_reasons(warehouse) == [("web_logs", "ts es nulo")] * 2
    assert read_watermark(warehouse, WEB) == EVENING_TIME
    assert not warehouse.has(SALES)


def test_refresh_all_is_restartable_and_idempotent(spark, awkward_folder):
    tables = (*SEEDED_TABLES, SALES, INVENTORY, ERRORS, WATERMARKS)
    warehouse, baseline = (
        create_working_copy(spark, awkward_folder, *tables, named=True)
        for _ in range(2)
    )
    register_catalog_objects(warehouse)
    feeds = {
        source: read_table(spark, awkward_folder, source.feed) for source in SOURCES
    }
    refresh_all(baseline, feeds)

    assert (
        run_with_restarts(warehouse, lambda faulty_wh: refresh_all(faulty_wh, feeds))
        >= 4
    )

    assert_matches_sql(
        control_totals(warehouse).toArrow(), "warehouse_refresh_all", awkward_folder
    )
    watermarks = warehouse.read(WATERMARKS).drop("ultima_actualizacion")
    assert_matches_sql(watermarks.toArrow(), "watermark_state", awkward_folder)
    assert get_rejection_reasons(warehouse) == get_rejection_reasons(baseline)
    assert max(Counter(values(warehouse.read(ERRORS), "id_error")).values()) == 1
    assert (
        spark.table(f"{warehouse.name}.v_ventas_detalle").count()
        == baseline.read(SALES).count()
    )
    files_before = list_data_files(warehouse)
    refresh_all(warehouse, feeds)
    assert list_data_files(warehouse) == files_before


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data, awkward_folder) -> str:
    return str(data / "sf0.01") if request.param == "realistic" else awkward_folder


def test_new_snapshots_get_unique_ids_above_existing_max(spark, folder):
    merged_df = queries.load_inventory_snapshot(spark, folder)
    max_id = max(values(read_table(spark, folder, INVENTORY), "id_inventario"))
    existing_id = when(col("id_inventario") <= max_id, col("id_inventario"))
    without_new_ids = merged_df.withColumn("id_inventario", existing_id)
    assert_matches_sql(without_new_ids.toArrow(), "merged_snapshots", folder)
    assert (
        merged_df.select("id_inventario").dropna().distinct().count()
        == merged_df.count()
    )


def test_quarantine_stores_full_record_and_rejection_reason(spark, folder):
    errors = queries.quarantine_errors(spark, folder).collect()
    actual = {
        row.seq: json.loads(row.registro_json, parse_float=Decimal)
        | {"error": row.error_descripcion}
        for row in errors
    }
    expected = run_sql(load_reference_sql("split_rejected"), folder).to_pylist()
    assert actual == {record["seq"]: record for record in expected}
    next_id = max(values(read_table(spark, folder, ERRORS), "id_error")) + 1
    assert sorted(row.id_error for row in errors) == list(
        range(next_id, next_id + len(expected))
    )


def test_records_round_trip_through_json(spark, folder):
    json_rows = values(queries.record_to_json(spark, folder))
    records = [
        tuple(json.loads(payload, parse_float=Decimal).values())
        for _, payload in json_rows
    ]
    assert records == values(read_table(spark, folder, POS_FEED))


@pytest.mark.parametrize("landed", [False, True])
def test_identical_invalid_event_in_later_batch_is_also_quarantined(
    spark, warehouse, tmp_path, landed
):
    for day in (20, 21):
        events = [("page_view", datetime(2025, 1, day), "s"), ("page_view", None, "s")]
        feed = make_df(spark, WEB_FEED, *events)
        if landed:
            feed.write.parquet(str(tmp_path / "feed"), "append")
            feed = read_path(spark, str(tmp_path / "feed"), WEB_FEED)
        load_web_events(warehouse, feed)
        load_web_events(warehouse, feed)
    assert values(warehouse.read(ERRORS), "error_descripcion") == ["ts es nulo"] * 2
