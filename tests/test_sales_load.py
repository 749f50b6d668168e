"""Tests for the incremental sales load, using the small sample shop dataset."""

import hashlib
import json
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.frames import list_data_files, get_table_dir, make_df, values
from tests.support.shop import (
    VALID_BATCH,
    INVALID_BATCH,
    MORNING_SALES,
    make_sale,
    make_pos_feed,
)
from tests.support.stops import run_with_restarts
from trastienda.operators.routing import filter_valid, rejected
from trastienda.plans import restart_drill, sales_changes
from trastienda.plans.sales_catch_up import RUN_LOG, load_deliveries
from trastienda.plans.sales_load import (
    LoadReport,
    check_sales_against_warehouse,
    load_sales,
)
from trastienda.plans.sales_recovery import recover_late_sales, reprocess_quarantine
from trastienda.plans.sales_transform import (
    conform_sales,
    first_arrivals,
    validate_sales,
)
from trastienda.quality.integrity import build_integrity_report
from trastienda.reports.products import top_products
from trastienda.reports.sales import sales_by_segment, sales_by_store
from trastienda.scratch import checkpoint
from trastienda.sources.systems import POS
from trastienda.swaps import IncompleteSwapError
from trastienda.tables.feeds import POS_FEED
from trastienda.tables.star import (
    CALENDAR,
    CROSSWALK,
    CUSTOMERS,
    ERRORS,
    PRODUCTS,
    SALES,
    STAR_SCHEMA,
    STORES,
    WATERMARKS,
)
from trastienda.warehouse.setup import create_working_copy
from trastienda.warehouse.views import DAILY_SUMMARY
from trastienda.warehouse.watermarks import read_watermark

CORRECTED_SALE = make_sale(
    1001, "2025-03-02 09:00:00", 3, 4567, "POS_SKU_456", 5, "10.00", delivery=2
)


def clone_warehouse(warehouse):
    tables = [table for table in STAR_SCHEMA if warehouse.has(table)]
    clone = create_working_copy(warehouse.spark, warehouse.location, *tables)
    clone.clock = warehouse.clock
    return clone


def assert_warehouses_equal(warehouse, other):
    for table in (SALES, CUSTOMERS, CALENDAR, ERRORS, WATERMARKS):
        rows, other_rows = (
            values(w.read(table).drop("id_error")) for w in (warehouse, other)
        )
        assert rows == other_rows, table.name


def test_load_deduplicates_and_quarantines_invalid_record(spark, warehouse):
    report = load_sales(warehouse, make_pos_feed(spark, *INVALID_BATCH))

    assert report == LoadReport(5, 3, 1, 1, datetime(2025, 1, 15, 14, 20))
    columns = ("id_venta", "total_venta", "segmento_cliente", "dedup_hash")
    assert values(warehouse.read(SALES), *columns) == [
        (1001, Decimal("51.00"), "premium", "67b0ef62b886531a8abcf4418fae0386"),
        (1002, Decimal("89.99"), "anonimo", "d946e4f6ca15455f81725f380c560605"),
        (1003, Decimal("45.00"), "regular", "79ab8db8d2fe4ef262b51879c94e21bf"),
    ]
    assert set(values(warehouse.read(SALES), "carga_timestamp")) == {warehouse.clock()}
    [(error_id, source, record, reason, rejected_at, processed)] = values(
        warehouse.read(ERRORS)
    )
    assert (error_id, source, reason) == (1, "pos_ventas", "cantidad negativa")
    assert (rejected_at, processed) == (warehouse.clock(), False)
    assert json.loads(record) == dict(zip(POS_FEED.columns, (5, *INVALID_BATCH[-1])))
    assert read_watermark(warehouse, POS) == report.watermark


def test_reports_on_valid_batch(spark, warehouse):
    load_sales(warehouse, make_pos_feed(spark, *VALID_BATCH))
    sales = warehouse.read(SALES)

    def format_rows(report):
        return [
            " ".join(map(str, row)) for row in report.drop("ticket_promedio").collect()
        ]

    by_store = sales_by_store(sales, warehouse.read(STORES))
    assert format_rows(by_store) == [
        "Plaza 3 275.98",
        "Outlet 2 120.00",
        "Centro 2 115.49",
    ]
    assert values(by_store, "ticket_promedio") == pytest.approx(
        [57.745, 60, 275.98 / 3]
    )
    assert format_rows(sales_by_segment(sales)) == [
        "anonimo 2 269.97",
        "regular 2 120.00",
        "premium 2 76.50",
        "vip 1 45.00",
    ]
    assert format_rows(top_products(sales, warehouse.read(PRODUCTS), 3)) == [
        "Zapatillas Calzado 3 269.97",
        "Calcetines Accesorios 8 120.00",
        "Camiseta Ropa 3 76.50",
    ]
    assert sorted(format_rows(DAILY_SUMMARY.over(sales))) == [
        "2025-01-15 3 2 2 115.49 1",
        "2025-01-15 5 3 7 275.98 2",
        "2025-01-15 8 2 6 120.00 2",
    ]


def test_rejection_reason_is_first_failed_rule(spark, warehouse):
    mappings = [
        ("pos", "RETIRED", "PROD_001", False),
        ("pos", "UNDECIDED", "PROD_001", None),
    ]
    schema = "sistema string, id_sistema string, sku_unificado string, activo boolean"
    warehouse.append(CROSSWALK, make_df(spark, schema, *mappings))
    cases = [
        (make_sale(1, "2025-1-16 10:00:00", code=None), "created_at invalido"),
        (make_sale(1, code=None), "Producto None no encontrado en mapeo"),
        (
            make_sale(1, code="100%s", quantity=-1),
            "Producto 100%s no encontrado en mapeo",
        ),
        (make_sale(1, code="RETIRED"), "Producto RETIRED no encontrado en mapeo"),
        (make_sale(1, code="UNDECIDED"), "Producto UNDECIDED no encontrado en mapeo"),
        (make_sale(1, code="INV_1"), "Producto INV_1 no encontrado en mapeo"),
        (make_sale(1, quantity=None, price="-1"), "cantidad es nula"),
        (make_sale(1, quantity=-1, price="-1"), "cantidad negativa"),
        (make_sale(None, price="-1"), "precio_unitario negativo"),
        (make_sale(None, price=None), "precio_unitario es nulo"),
        (make_sale(None, store=99), "id_venta es nulo"),
        (make_sale(1, store=None, price="50000000.00"), "tienda desconocida"),
        (make_sale(1, price="50000000.00"), "total_venta fuera de rango"),
        (make_sale(1, price="49999999.99"), None),
        (make_sale(1, quantity=0, price="0"), None),
    ]
    validated_df = check_sales_against_warehouse(
        warehouse, make_pos_feed(spark, *(record for record, _ in cases))
    )
    assert [error for _, error in values(validated_df, "seq", "error")] == [
        error for _, error in cases
    ]


def test_validation_splits_valid_and_rejected_records(spark):
    feed = make_pos_feed(
        spark, make_sale(1, code=None), make_sale(2, code="", store=99)
    )
    validated_df = validate_sales(feed)
    assert values(filter_valid(validated_df)) == [(2, *make_sale(2, code="", store=99))]
    assert values(rejected(validated_df, feed.columns)) == [
        (1, *make_sale(1, code=None), "id_producto es nulo")
    ]


def test_deduplication_keeps_first_valid_record_by_arrival_order(spark, warehouse):
    feed = make_pos_feed(
        spark,
        make_sale(1, quantity=-1),
        make_sale(1, "2025-01-15 10:00:00", quantity=9),
        make_sale(1, "2025-01-16 10:00:00", quantity=3),
        make_sale(1, "2025-01-15 10:00:01", quantity=4),
    )
    assert load_sales(warehouse, feed) == LoadReport(
        3, 1, 1, 1, datetime(2025, 1, 16, 10)
    )
    assert values(warehouse.read(SALES), "cantidad") == [3]


def test_dedup_hash_formats_totals_without_extra_trailing_zeros(spark, warehouse):
    totals = ["0.0", "0.05", "0.5", "10.0", "12345678.5", "99999999.99"]
    feed = make_pos_feed(
        spark,
        *(make_sale(n, quantity=1, price=total) for n, total in enumerate(totals)),
    )
    facts = conform_sales(
        first_arrivals(check_sales_against_warehouse(warehouse, feed)),
        warehouse.read(CUSTOMERS),
    )
    hash_inputs = [f"5|2025-01-15|PROD_001|1|{total}" for total in totals]
    hashes = [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]
    assert values(facts, "id_venta", "dedup_hash") == list(enumerate(hashes))


def test_correction_updates_only_quantity_total_and_segment(spark, warehouse):
    load_sales(warehouse, make_pos_feed(spark, make_sale(1001)))
    before = warehouse.read(SALES).first().asDict()
    warehouse.clock = lambda: datetime(2025, 3, 3)

    load_sales(warehouse, make_pos_feed(spark, CORRECTED_SALE))

    [after] = warehouse.read(SALES).collect()
    updates = {
        "cantidad": 5,
        "total_venta": Decimal("50.00"),
        "segmento_cliente": "vip",
    }
    assert after.asDict() == before | updates


def test_load_adds_missing_customer_and_calendar_rows(spark, warehouse):
    load_sales(
        warehouse, make_pos_feed(spark, make_sale(1, "2027-05-01 08:00:00", customer=7))
    )

    assert values(warehouse.read(SALES), "segmento_cliente") == ["sin_clasificar"]
    stub = (7, None, None, "sin_clasificar", None, True, warehouse.clock())
    assert stub in values(warehouse.read(CUSTOMERS))
    assert warehouse.read(CALENDAR).count() == 3 * 365
    assert (
        values(
            build_integrity_report(
                {table: warehouse.read(table) for table in STAR_SCHEMA}
            )
        )
        == []
    )


def test_load_without_new_records_writes_nothing(spark, warehouse):
    files_before = list_data_files(warehouse)
    report = load_sales(
        warehouse, make_pos_feed(spark, make_sale(1, "2025-01-15 10:00:00"))
    )
    assert report == LoadReport(0, 0, 0, 0, POS.first_mark)
    assert list_data_files(warehouse) == files_before


def test_replay_leaves_data_files_unchanged(spark, warehouse):
    feed = make_pos_feed(spark, *INVALID_BATCH, make_sale(7, None), make_sale(7, None))
    first_report = load_sales(warehouse, feed)
    files_before = list_data_files(warehouse)

    assert load_sales(warehouse, feed) == LoadReport(2, 0, 2, 0, first_report.watermark)
    assert load_sales(warehouse, feed, mark=POS.first_mark) == first_report
    assert list_data_files(warehouse) == files_before
    assert warehouse.read(ERRORS).count() == 3


def test_load_restarted_after_every_write_matches_uninterrupted_load(spark, warehouse):
    load_sales(warehouse, make_pos_feed(spark, *MORNING_SALES))
    baseline = clone_warehouse(warehouse)
    feed = make_pos_feed(
        spark,
        CORRECTED_SALE,
        make_sale(7, "2026-01-01 00:00:00", customer=7),
        make_sale(8, None),
        make_sale(8, None),
    )
    load_sales(baseline, feed)

    assert (
        run_with_restarts(warehouse, lambda faulty_wh: load_sales(faulty_wh, feed)) == 4
    )
    assert_warehouses_equal(warehouse, baseline)


def test_interrupted_load_does_not_advance_watermark(spark, warehouse):
    for writable, sales_count in [
        (restart_drill.WRITABLE_THROUGH_ERRORS, 0),
        (restart_drill.WRITABLE_THROUGH_SALES, 3),
    ]:
        restricted_wh = restart_drill.RestrictedWarehouse(warehouse, writable)
        with pytest.raises(restart_drill.WriteNotAllowedError):
            load_sales(restricted_wh, make_pos_feed(spark, *INVALID_BATCH))
        summary = restart_drill.summarize_sales_load(warehouse)
        columns = ("filas_ventas", "filas_errores", "ultimo_timestamp")
        assert values(summary, *columns) == [(sales_count, 1, POS.first_mark)]


def test_catch_up_matches_sequential_batch_loads(spark, warehouse):
    feed = make_pos_feed(
        spark,
        *INVALID_BATCH,
        CORRECTED_SALE,
        make_sale(1005, "2025-01-15 14:00:00", delivery=2),
        make_sale(1001, "2025-03-05 09:00:00", customer=9, quantity=7, delivery=5),
        make_sale(1004, "2025-03-05 10:00:00", delivery=5),
        make_sale(1006, "never", delivery=6),
    )
    baseline = clone_warehouse(warehouse)
    for batch_id in (1, 2, 5, 6):
        load_sales(baseline, feed.filter(feed.lote == batch_id))

    load_deliveries(warehouse, feed)

    assert_warehouses_equal(warehouse, baseline)
    assert values(warehouse.read(RUN_LOG).drop("nuevo_watermark")) == [
        (1, 0, 5, 1, 3, 0, 1),
        (2, 1, 1, 0, 0, 1, 0),
        (5, 0, 2, 0, 1, 1, 0),
        (6, 0, 1, 1, 0, 0, 0),
    ]


def test_restarted_catch_up_logs_same_counts_as_uninterrupted_run(spark, warehouse):
    feed = make_pos_feed(spark, *VALID_BATCH)
    run_with_restarts(warehouse, lambda faulty_wh: load_deliveries(faulty_wh, feed))
    assert values(warehouse.read(RUN_LOG), "insertados", "actualizados") == [(7, 0)]


@pytest.mark.parametrize("broken", [WATERMARKS, CALENDAR])
def test_load_fails_without_writing_after_incomplete_partition_swap(
    spark, warehouse, broken
):
    load_sales(warehouse, make_pos_feed(spark, make_sale(1001)))
    partition = next(get_table_dir(warehouse, broken).glob("*=*"))
    shutil.copytree(
        partition, partition.parent / ".spark-staging-killed" / partition.name
    )
    files_before = list_data_files(warehouse)
    with pytest.raises(IncompleteSwapError):
        load_sales(warehouse, make_pos_feed(spark, CORRECTED_SALE, make_sale(8, None)))
    assert list_data_files(warehouse) == files_before


def test_load_scans_feed_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    load_sales(
        warehouse,
        make_pos_feed(spark, *INVALID_BATCH).mapInArrow(count_rows, POS_FEED.schema),
    )
    assert rows_read.value == len(INVALID_BATCH)


def test_correction_of_old_sale_rewrites_only_its_date_partition(spark, warehouse):
    daily_sales = [make_sale(1000 + n, f"2025-01-2{n} 10:00:00") for n in range(3)]
    load_sales(warehouse, make_pos_feed(spark, *daily_sales))
    files_before = list_data_files(warehouse, SALES)
    load_sales(warehouse, make_pos_feed(spark, CORRECTED_SALE))
    changed_files = files_before ^ list_data_files(warehouse, SALES)
    assert {file.partition("/")[0] for file in changed_files} == {
        "fecha_venta=2025-01-21"
    }


def test_late_arriving_sales_are_recovered_once(spark, warehouse):
    load_sales(warehouse, make_pos_feed(spark, make_sale(1)))
    feed = make_pos_feed(
        spark,
        make_sale(1, quantity=9),
        make_sale(2, "2025-01-15 09:30:01"),
        make_sale(3, "2025-01-15 09:30:00"),
    )
    assert values(
        recover_late_sales(warehouse, feed, timedelta(hours=2)), "id_venta"
    ) == [2]
    assert recover_late_sales(warehouse, feed, timedelta(hours=2)).isEmpty()
    assert values(warehouse.read(SALES), "id_venta", "cantidad") == [(1, 2), (2, 2)]
    assert read_watermark(warehouse, POS) == datetime(2025, 1, 15, 11, 30)


def test_quarantined_sales_are_loaded_after_code_is_mapped(spark, warehouse):
    unmapped = [
        make_sale(1, code="NEW"),
        make_sale(1, code="NEW"),
        make_sale(2, code="NEW"),
        make_sale(3, code="?"),
    ]
    load_sales(warehouse, make_pos_feed(spark, *unmapped, make_sale(2, quantity=8)))
    schema = "sistema string, id_sistema string, sku_unificado string"
    warehouse.insert_new(CROSSWALK, make_df(spark, schema, ("pos", "NEW", "PROD_004")))

    assert run_with_restarts(warehouse, reprocess_quarantine) >= 2

    assert values(
        warehouse.read(SALES), "id_venta", "id_producto", "cantidad", "fuente"
    ) == [
        (1, "PROD_004", 2, "pos"),
        (2, "PROD_001", 8, "pos"),
    ]
    assert values(warehouse.read(ERRORS), "procesado") == [False, True, True, True]


def test_change_feed_survives_retries_and_refreshes_daily_summary(spark, warehouse):
    load_sales(warehouse, make_pos_feed(spark, *VALID_BATCH))
    sales_changes.rebuild_daily_summary(warehouse)
    feed = make_pos_feed(
        spark, CORRECTED_SALE, MORNING_SALES[1], make_sale(9, "2025-02-01 08:00:00")
    )
    valid_df = first_arrivals(check_sales_against_warehouse(warehouse, feed))
    batch = checkpoint(conform_sales(valid_df, warehouse.read(CUSTOMERS)))

    run_with_restarts(
        warehouse,
        lambda faulty_wh: sales_changes.upsert_and_publish(faulty_wh, batch, 1),
    )

    changes = sales_changes.read_published_changes(warehouse, 1)
    assert values(
        changes, "operacion", "fecha_venta", "cantidad_antes", "cantidad"
    ) == [
        ("insert", date(2025, 2, 1), None, 2),
        ("unchanged", date(2025, 1, 15), 1, 1),
        ("update", date(2025, 1, 15), 2, 5),
    ]
    assert sales_changes.refresh_daily_summary(warehouse, changes).count() == 3
    rebuilt_df = DAILY_SUMMARY.over(warehouse.read(SALES))
    assert values(warehouse.read(sales_changes.DAILY_SUMMARY_TABLE)) == values(
        rebuilt_df
    )
