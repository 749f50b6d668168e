"""End-to-end tests for the command-line interface."""

import json

from tests.support.frames import values
from trastienda.catalog import discover_queries
from trastienda.cli import main
from trastienda.plans.customers import SEGMENT_HISTORY
from trastienda.plans.sales_changes import CHANGE_FEED, DAILY_SUMMARY_TABLE
from trastienda.plans.web_load import WEB_EVENTS
from trastienda.streaming.customers import CURRENT_CUSTOMERS
from trastienda.tables.star import CUSTOMERS, ERRORS, INVENTORY, SALES
from trastienda.warehouse.store import Warehouse


def test_end_to_end_from_setup_to_report(spark, awkward_folder, tmp_path, capsys):
    location = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    pos_path, crm_path, inventory_path = (
        f"{awkward_folder}/{name}.parquet"
        for name in ("ventas_pos", "crm_clientes", "inventario_api")
    )
    for command, *args in [
        ("setup", awkward_folder, "--period", "day"),
        ("map-codes", inventory_path),
        ("catch-up", pos_path),
        ("refresh", awkward_folder),
        ("recover", pos_path, "--hours", "2400"),
        ("reprocess",),
        ("restate", crm_path),
        ("history", crm_path),
        ("summarize",),
        ("load", "pos_ventas", pos_path, "--mark", "2025-02-05", "--publish", "1"),
        ("recluster",),
        ("follow", "customers", str(tmp_path / "progress"), crm_path),
    ]:
        main([command, location, *args, "--name", "cadena"])
    main(["query", "sales_by_segment", location, "--output", report_path])

    warehouse = Warehouse(spark, location)
    sales_count = warehouse.read(SALES).count()
    assert (
        sum(values(spark.read.parquet(report_path), "num_transacciones"))
        == sales_count
        > 0
    )
    assert spark.table("cadena.v_ventas_detalle").count() == sales_count
    assert warehouse.period == "day" and warehouse.has(CURRENT_CUSTOMERS)
    assert warehouse.has(SEGMENT_HISTORY)
    assert "update" in values(warehouse.read(CHANGE_FEED), "operacion")
    summary_view_df = spark.table("cadena.v_ventas_resumen_diario")
    assert values(warehouse.read(DAILY_SUMMARY_TABLE)) == values(summary_view_df)
    assert "insertados" in capsys.readouterr().out


def test_loads_each_source_from_landing_files(warehouse, tmp_path, capsys):
    timestamp_field = {"timestamp": "2025-01-20T10:00:00Z"}
    entry = {"id_producto": "INV_1", "ubicacion": "A", "stock": 4}
    files = {
        "crm": "header\n7,Invented Name,,vip,2025-01-20\n7,Invented Name,,nuevo,2025-01-20",
        "pos_ventas": "header\n1,2025-01-20 10:00:00,5,7,POS_SKU_789,2,1.5",
        "inventario": json.dumps(
            timestamp_field | {"status": "success", "data": [entry]}
        ),
        "web_logs": json.dumps(
            timestamp_field | {"event_type": "page_view", "session_id": "s"}
        ),
    }
    for source, content in files.items():
        (tmp_path / source).mkdir()
        (tmp_path / source / "delivery").write_text(content)
        main(["load", warehouse.location, source, str(tmp_path / source), "--landed"])

    assert "extracted=1, loaded=1, rejected=0, duplicates=0" in capsys.readouterr().out
    assert warehouse.read(CUSTOMERS).count() == 4
    assert values(warehouse.read(SALES), "id_venta", "segmento_cliente") == [
        (1, "nuevo")
    ]
    assert values(warehouse.read(INVENTORY), "sku_unificado", "stock") == [
        ("PROD_001", 4)
    ]
    assert values(warehouse.read(WEB_EVENTS), "session_id") == ["s"]
    assert not warehouse.has(ERRORS)


def test_lists_every_query_with_its_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
