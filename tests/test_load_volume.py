"""Tests that the sales loads avoid unnecessary shuffles and writes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.frames import get_table_dir, make_df, values
from tests.support.plans import get_node_input_columns, recorded_steps
from trastienda.functions.retail import content_hash
from trastienda.plans.sales_catch_up import load_deliveries
from trastienda.plans.sales_load import load_all_sales
from trastienda.streaming.sales import follow_sales
from trastienda.tables.feeds import POS_FEED
from trastienda.tables.star import CROSSWALK, ERRORS, SALES, STORES


@pytest.fixture
def feed(warehouse):
    """Return 20 synthetic anonymous sales and a second batch correcting the first to five units."""
    product_code = (
        warehouse.read(CROSSWALK)
        .filter("sistema = 'pos' AND activo")
        .first()
        .id_sistema
    )
    store_id = warehouse.read(STORES).first().id_tienda
    sales = [*((1, sale_id, 1) for sale_id in range(20)), (2, 0, 5)]
    records = [
        (
            seq,
            batch_id,
            sale_id,
            "2025-01-15 12:00:00",
            store_id,
            None,
            product_code,
            quantity,
            2,
        )
        for seq, (batch_id, sale_id, quantity) in enumerate(sales)
    ]
    return make_df(warehouse.spark, POS_FEED, *records)


@pytest.fixture
def staged(feed, monkeypatch):
    """Capture each subsequent staging write as an Arrow table."""
    original_write = DataFrameWriter.parquet
    batches = []

    def write_and_capture(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if "/staging-" in path:
            batches.append(pq.read_table(path.removeprefix("file:")))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return batches


def count_non_null(column: str, batches) -> int:
    arrays = [batch[column] for batch in batches if column in batch.column_names]
    return sum(len(array) - array.null_count for array in arrays)


def test_reload_stages_before_image_only_for_changed_rows(warehouse, feed, staged):
    load_all_sales(warehouse, feed)
    load_all_sales(warehouse, feed.filter("seq > 0"))
    assert count_non_null("antes", staged) == 1
    assert values(warehouse.read(SALES), "cantidad") == [1] * 19 + [5]


@pytest.mark.parametrize("broadcast_values, folded", [(100, 1), (0, 20)])
def test_stream_merges_only_resent_sales_within_broadcast_limit(
    warehouse, feed, staged, tmp_path, monkeypatch, broadcast_values, folded
):
    monkeypatch.setattr(
        "trastienda.operators.joins.MAX_BROADCAST_VALUES", broadcast_values
    )
    feed.write.parquet(f"{tmp_path}/landing")

    follow_sales(
        warehouse, f"{tmp_path}/landing", f"{tmp_path}/progress"
    ).awaitTermination()

    assert count_non_null("dedup_hash", staged) == folded
    assert values(warehouse.read(SALES), "cantidad") == [1] * 19 + [5]
    [original_hash] = set(values(warehouse.read(SALES), "dedup_hash"))
    assert len(original_hash) == 32


@pytest.mark.parametrize("day, shuffles", [("id DIV 25", 0), ("id % 4", 1)])
def test_copy_in_writes_compact_files_and_shuffles_only_if_unsorted(
    empty_warehouse, day, shuffles
):
    sales = empty_warehouse.spark.range(100, numPartitions=4).selectExpr(
        "id AS id_venta", f"date_add(DATE'2025-01-01', int({day})) AS fecha_venta"
    )
    with recorded_steps() as plans:
        empty_warehouse.copy_in(SALES, sales)

    assert len(get_node_input_columns("Exchange", plans)) == shuffles
    assert values(empty_warehouse.read(SALES), *sales.columns) == values(sales)
    footers = map(
        pq.read_metadata, get_table_dir(empty_warehouse, SALES).rglob("part-*.parquet")
    )
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 4


def test_raw_columns_are_staged_only_for_rejected_records(warehouse, feed, staged):
    load_deliveries(warehouse, feed.filter("lote = 1").replace(7, None, "id_venta"))

    validated = [batch for batch in staged if "momento" in batch.column_names]
    assert (
        count_non_null("created_at", validated)
        == count_non_null("id_producto", validated)
        == 1
    )
    [record] = values(warehouse.read(ERRORS), "registro_json")
    assert "2025-01-15 12:00:00" in record and feed.first().id_producto in record
    assert warehouse.read(SALES).count() == 19


def test_new_sales_are_hashed_after_last_shuffle(warehouse, feed):
    with recorded_steps() as plans:
        load_all_sales(warehouse, feed)

    [insert_plan] = [plan for plan in plans if "md5(" in plan]
    assert insert_plan.index("md5(") > insert_plan.rindex(") Exchange\n")
    sales = warehouse.read(SALES)
    assert sales.filter(sales.dedup_hash == content_hash()).count() == 20
