"""Tests for catalog and customer maintenance. All personal data in these tests is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.frames import list_data_files, make_df, values
from tests.support.shop import MORNING_SALES, make_pos_feed
from tests.support.stops import Stopped, FaultInjectingWarehouse, run_with_restarts
from trastienda.cli import main
from trastienda.plans.catalog_load import load_catalog
from trastienda.plans.dimension_updates import CHANGE_REQUESTS, update_dimensions
from trastienda.plans.erasure import PENDING_ERASURES, customer_totals, erase_customers
from trastienda.plans.product_merges import merge_products
from trastienda.plans.sales_load import check_sales_against_warehouse, load_sales
from trastienda.sources.parquet import read_table
from trastienda.tables.feeds import CRM_FEED, POS_FEED, WEB_FEED
from trastienda.tables.star import (
    CROSSWALK,
    CUSTOMERS,
    ERRORS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
)

LATER_TIME = datetime(2025, 3, 1)
SKU_MERGE_SCHEMA = "sku_unificado string, sku_maestro string"


def test_catalog_load_inserts_updates_and_quarantines(spark, warehouse):
    warehouse.clock = lambda: LATER_TIME
    products = make_df(
        spark,
        "sku_unificado string, nombre string",
        *[("NEW", "x" * 201), ("NEW", "First"), ("NEW", "Second"), (None, "Keyless")],
        *[("PROD_001", "Camiseta"), ("PROD_002", "Botas")],
    )
    mappings = make_df(
        spark,
        "sistema string, id_sistema string, sku_unificado string",
        *[("pos", "N", "NEW"), ("pos", "M", "MISSING"), ("pos", None, "NEW")],
    )

    outcomes = load_catalog(warehouse, products, mappings)

    assert values(outcomes.drop("activo")) == [
        ("dim_producto", None, "rechazado", "valor obligatorio nulo", None),
        ("dim_producto", "NEW", "duplicado", None, "NEW"),
        ("dim_producto", "NEW", "insertado", None, "NEW"),
        ("dim_producto", "NEW", "rechazado", "texto demasiado largo", "NEW"),
        ("dim_producto", "PROD_001", "sin_cambio", None, "PROD_001"),
        ("dim_producto", "PROD_002", "actualizado", None, "PROD_002"),
        ("producto_map", None, "insertado", None, "NEW"),
        ("producto_map", None, "rechazado", "producto desconocido", None),
        ("producto_map", None, "rechazado", "valor obligatorio nulo", None),
    ]
    columns = ("nombre", "categoria", "activo", "ultima_actualizacion")
    stored_rows = values(warehouse.read(PRODUCTS), *columns)
    assert [row for row in stored_rows if LATER_TIME in row] == [
        ("Botas", "Calzado", True, LATER_TIME),
        ("First", None, True, LATER_TIME),
    ]
    assert values(warehouse.read(CROSSWALK))[-1] == (
        9,
        "pos",
        "N",
        "NEW",
        True,
        LATER_TIME,
    )
    assert (
        values(warehouse.read(ERRORS), "fuente")
        == [PRODUCTS.name] * 2 + [CROSSWALK.name] * 2
    )
    files_before = list_data_files(warehouse)
    load_catalog(warehouse, products, mappings)
    assert list_data_files(warehouse) == files_before


def test_deactivated_code_no_longer_maps_to_sku(spark, warehouse, tmp_path):
    inactive = [("pos", "POS_SKU_789", False), ("pos", "NEVER_MAPPED", False)]
    for table, df in {
        PRODUCTS: make_df(spark, "sku_unificado string"),
        CROSSWALK: make_df(
            spark, "sistema string, id_sistema string, activo boolean", *inactive
        ),
    }.items():
        df.write.parquet(str(tmp_path / "delivery" / f"{table.name}.parquet"))
    mappings_before = values(warehouse.read(CROSSWALK).drop("activo"))

    main(["catalog", warehouse.location, str(tmp_path / "delivery")])

    validated_df = check_sales_against_warehouse(
        warehouse, make_pos_feed(spark, *MORNING_SALES)
    )
    assert values(validated_df, "sku_unificado") == [None, "PROD_002", "PROD_003"]
    assert values(warehouse.read(CROSSWALK).drop("activo")) == mappings_before


def test_dimension_updates_change_only_requested_fields_and_enforce_constraints(
    spark, warehouse
):
    seeded_at, warehouse.clock = warehouse.clock(), lambda: LATER_TIME
    invalid = {
        ("dim_tienda", "03", "activa", "false"): "fila desconocida",
        ("dim_tienda", "3", "nombre", None): "valor obligatorio nulo",
        ("dim_tienda", "3", "tipo", "kiosco"): "valor no permitido",
        ("dim_tienda", "3", "id_tienda", "4"): "columna no modificable",
        ("dim_tienda", "8", "region", "Sur"): "solicitudes contradictorias",
        ("dim_tienda", "8", "region", "Este"): "solicitudes contradictorias",
        ("dim_producto", "PROD_001", "precio_sugerido", "caro"): "valor ilegible",
        ("producto_map", "1", "sku_unificado", "MISSING"): "producto desconocido",
        (None, "1", "activo", "false"): "tabla desconocida",
    }
    valid = [("dim_tienda", "3", "activa", "false")] * 2 + [
        ("dim_tienda", "5", "activa", "true")
    ]

    report = update_dimensions(
        warehouse, make_df(spark, CHANGE_REQUESTS, *valid, *invalid)
    )

    assert values(
        report.filter("resultado != 'rechazado'").drop("tabla", "columna")
    ) == [
        ("3", "true", "false", "actualizado"),
        ("5", "true", "true", "sin_cambio"),
    ]
    assert values(
        warehouse.read(STORES), "nombre", "region", "activa", "ultima_actualizacion"
    ) == [
        ("Centro", None, False, LATER_TIME),
        ("Outlet", None, True, seeded_at),
        ("Plaza", None, True, seeded_at),
    ]
    errors = values(warehouse.read(ERRORS), "registro_json", "error_descripcion")
    assert {
        tuple(json.loads(record).values()): reason for record, reason in errors
    } == invalid


def test_restarted_product_merge_does_not_double_count_stock(spark, warehouse):
    day = date(2025, 1, 15)
    stock = [(1, "PROD_002", "A", 3, None), (2, "PROD_001", "A", 4, 2)]
    stock += [(3, "PROD_002", "B", 5, None)]
    warehouse.append(
        INVENTORY, make_df(spark, INVENTORY, *((*row, day) for row in stock))
    )
    warehouse.append(SALES, make_df(spark, SALES, (1, day, 3, None, "PROD_002")))
    merges_df = make_df(spark, SKU_MERGE_SCHEMA, ("PROD_002", "PROD_001"))

    assert (
        run_with_restarts(
            warehouse, lambda faulty_wh: merge_products(faulty_wh, merges_df)
        )
        == 2
    )

    expected = [(1, "PROD_001", "A", 7, 2, day), (3, "PROD_001", "B", 5, None, day)]
    assert values(warehouse.read(INVENTORY)) == expected
    assert values(warehouse.read(SALES), "id_producto") == ["PROD_001"]
    assert values(warehouse.read(CROSSWALK), "sku_unificado").count("PROD_001") == 4
    assert values(warehouse.read(PRODUCTS).filter("NOT activo"), "sku_unificado") == [
        "PROD_002"
    ]
    with pytest.raises(ValueError, match="PROD_002"):
        merge_products(
            warehouse,
            merges_df.union(make_df(spark, SKU_MERGE_SCHEMA, ("PROD_001", "PROD_003"))),
        )


def test_interrupted_erasure_resumes_and_removes_all_personal_data(
    spark, warehouse, tmp_path
):
    feeds_dir = str(tmp_path / "feeds")
    pos_df = make_pos_feed(spark, *MORNING_SALES)
    pos_df.write.parquet(f"{feeds_dir}/{POS_FEED.name}.parquet")
    crm_df = make_df(
        spark, CRM_FEED, (1, 2341, "Invented Name"), (2, 1523, "Other Name")
    )
    # Simulate a run killed while overwriting this feed: only its completed staging copy remains.
    crm_df.write.parquet(f"{feeds_dir}/_erasing/{CRM_FEED.name}/rows")
    make_df(spark, WEB_FEED, *[{"user_id": 2341}] * 2).write.parquet(
        f"{feeds_dir}/web_logs.parquet"
    )
    load_sales(warehouse, pos_df)
    pii_record = {
        "user_id": 2341,
        "email": "made@up.example",
        "items": [{"price": 7.5}],
        "page": 'é"',
    }
    unmatched_json = [
        '{"id_cliente": "2341"}',
        '{"a": {"id_cliente": 2341}}',
        '{"id_cliente": 2341',
    ]
    errors_df = make_df(
        spark, "registro_json string", *zip([json.dumps(pii_record), *unmatched_json])
    )
    warehouse.append(ERRORS, errors_df)

    erasures_df = make_df(spark, PENDING_ERASURES, (2341,))
    with pytest.raises(Stopped):
        erase_customers(FaultInjectingWarehouse(warehouse), feeds_dir, erasures_df)
    run_with_restarts(
        warehouse,
        lambda faulty_wh: erase_customers(faulty_wh, feeds_dir, erasures_df.limit(0)),
    )

    assert values(warehouse.read(CUSTOMERS), "id_cliente") == [1523, 4567]
    assert values(
        warehouse.read(SALES), "id_cliente", "segmento_cliente", "total_venta"
    ) == [
        (None, "anonimo", Decimal("51.00")),
        (None, "anonimo", Decimal("89.99")),
        (1523, "regular", Decimal("45.00")),
    ]
    assert values(read_table(spark, feeds_dir, POS_FEED), "id_cliente") == [
        None,
        None,
        1523,
    ]
    assert values(read_table(spark, feeds_dir, CRM_FEED), "id_cliente") == [1523]
    assert warehouse.read(PENDING_ERASURES).isEmpty()
    [redacted_json] = set(values(warehouse.read(ERRORS), "registro_json")) - set(
        unmatched_json
    )
    assert json.loads(redacted_json) == pii_record | {"user_id": None, "email": None}
    totals = customer_totals(warehouse, feeds_dir).filter(
        "id_cliente IS NULL OR id_cliente = 2341"
    )
    assert values(totals) == [
        ("staging_errors", None, None, 4, 0),
        ("ventas_consolidadas", None, "anonimo", 2, Decimal("140.99")),
        ("ventas_pos", None, None, 2, 0),
        ("web_logs", None, None, 2, 0),
    ]
