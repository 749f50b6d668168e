"""Check that the physical plans scale to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, spark_partition_id

from tests.support.frames import (
    list_data_files,
    make_df,
    get_physical_plan,
    new_session_with_conf,
    values,
)
from trastienda.catalog import discover_queries
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import (
    MAX_BROADCAST_VALUES,
    broadcast_if_small,
    lookup_join,
)
from trastienda.plans.sales_transform import add_segment
from trastienda.scratch import checkpoint
from trastienda.sources.parquet import read_table
from trastienda.sources.systems import POS
from trastienda.tables.star import CUSTOMERS, PRODUCTS, SALES, STORES
from trastienda.warehouse.quarantine import read_errors_in_range, quarantine
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.views import SALES_DETAIL

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    name for name in QUERIES if re.search("reports|quality", QUERIES[name].__module__)
]


@pytest.fixture(scope="module")
def cluster_like(spark):
    """A session that simulates cluster scale with kilobyte AQE thresholds and no auto-broadcast."""
    conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
        "spark.sql.shuffle.partitions": 32,
    }
    return new_session_with_conf(spark, conf)


@pytest.fixture
def skewed(cluster_like):
    """A skewed DataFrame of 90,000 rows, a third of which have key 0."""
    ids_df = cluster_like.range(90_000, numPartitions=16)
    return ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text")


def max_rows_per_task(df) -> int:
    per_task = df.withColumn("task", spark_partition_id()).groupBy("task")
    return max(values(per_task.agg(count("*"), F.max("text")).drop("task")))[0]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_cross_joins_udfs_broadcasts_and_global_windows(
    cluster_like, data, name
):
    plan = get_physical_plan(QUERIES[name](cluster_like, str(data / "sf0.001")))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|BroadcastExchange", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_scans_prune_columns_and_push_down_filters(cluster_like, data):
    data_dir = str(data / "sf0.001")
    by_store_plan = get_physical_plan(QUERIES["sales_by_store"](cluster_like, data_dir))
    assert (
        "ReadSchema: struct<id_tienda:bigint,total_venta:decimal(10,2)>"
        in by_store_plan
    )
    from_raw_plan = get_physical_plan(
        QUERIES["store_revenue_from_raw"](cluster_like, data_dir)
    )
    assert "GreaterThan(created_at,2025-01-15 10:00:00)" in from_raw_plan
    assert "EqualTo(sistema,pos)" in from_raw_plan


def test_lookup_join_splits_skewed_key_unlike_plain_join(skewed):
    lookup_df = skewed.groupBy("key").agg(F.min("text").alias("first"))
    combined = concat("text", "first")
    assert (
        max_rows_per_task(
            skewed.join(lookup_df, "key", "left").withColumn("text", combined)
        )
        > 30_000
    )
    assert (
        max_rows_per_task(
            lookup_join(skewed, lookup_df, ["key"]).withColumn("text", combined)
        )
        < 5_000
    )


def test_first_per_key_applies_partial_group_limit_before_shuffle(skewed):
    before_shuffle = get_physical_plan(
        first_per_key(skewed, ["key"], ["text"])
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_upsert_finds_existing_sales_without_shuffling_table(
    cluster_like, data, tmp_path
):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    warehouse.append(SALES, read_table(cluster_like, str(data / "sf0.001"), SALES))
    existing_id = values(warehouse.read(SALES), "id_venta")[-5]
    batch = make_df(cluster_like, "id_venta bigint", (existing_id,), (2**60,))

    existing_df = warehouse.stored_versions(SALES, batch)

    assert "hashpartitioning" not in get_physical_plan(existing_df)
    assert re.search(
        r"PartitionFilters: [^]]*\(fecha_venta#\d+ = 202",
        get_physical_plan(existing_df),
    )
    assert f"LessThanOrEqual(id_venta,{existing_id})" in get_physical_plan(existing_df)
    assert values(existing_df, "id_venta") == [existing_id]


def test_large_upsert_reads_full_rows_only_from_matching_partitions(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr("trastienda.operators.joins.MAX_BROADCAST_VALUES", 0)
    warehouse = Warehouse(cluster_like, str(tmp_path))
    sales = [(sale_id, date(2025, 1, 1 + sale_id % 3), 1) for sale_id in range(90)]
    warehouse.append(SALES, make_df(cluster_like, SALES, *sales))
    batch = make_df(cluster_like, "id_venta bigint, cantidad int", (0, 5), (87, 5))

    plan = get_physical_plan(warehouse.stored_versions(SALES, batch))
    warehouse.upsert(SALES, batch)

    assert re.search(r"PartitionFilters: [^]]*\(fecha_venta#\d+ = 2025-01-01\)", plan)
    assert values(warehouse.read(SALES).where("cantidad = 5"), "id_venta") == [0, 87]
    assert sum("2025-01-01" in file for file in list_data_files(warehouse)) == 1


def test_error_range_filter_is_pushed_down_to_scan(cluster_like, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    quarantine(warehouse, POS, make_df(cluster_like, "seq bigint", (1,)))
    errors_df = read_errors_in_range(warehouse, POS, '{"seq":2}', '{"seq":3}')
    assert (
        'GreaterThanOrEqual(registro_json,{"seq":2})' in get_physical_plan(errors_df)
        and errors_df.isEmpty()
    )


def test_null_customer_ids_do_not_skew_joins(cluster_like, skewed):
    sales = skewed.selectExpr(
        "xxhash64(text) AS id_venta", "nullif(key, 0) AS id_cliente", "text"
    )
    customers = cluster_like.range(1_000).selectExpr(
        "id AS id_cliente", "string(id) AS segmento"
    )
    segmented = add_segment(sales, customers).withColumn(
        "text", col("segmento_cliente")
    )
    assert max_rows_per_task(segmented) < 5_000
    table_dfs = (
        make_df(cluster_like, table, {})
        for table in (SALES, STORES, CUSTOMERS, PRODUCTS)
    )
    for df in (segmented, SALES_DETAIL.over(*map(checkpoint, table_dfs))):
        assert "hashpartitioning(coalesce(id_cliente" in get_physical_plan(df)


def test_broadcasts_only_when_size_is_known_to_be_small(skewed):
    def is_broadcast(columns, row_count):
        right_df = broadcast_if_small(skewed.select(columns), row_count)
        return "Broadcast" in get_physical_plan(skewed.join(right_df, columns, "semi"))

    assert is_broadcast(["key"], MAX_BROADCAST_VALUES)
    assert not is_broadcast(["key"], MAX_BROADCAST_VALUES + 1)
    assert not is_broadcast(["text"], 1)
