"""Check that streaming output is independent of batching, input order and restarts."""

import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, rand
from tests.support.frames import make_df, values
from tests.support.shop import make_sale, make_pos_feed
from trastienda.sources.parquet import read_table
from trastienda.streaming import sales
from trastienda.tables.feeds import CRM_FEED, INVENTORY_FEED, POS_FEED, WEB_FEED
from trastienda.tables.star import CROSSWALK, CUSTOMERS, ERRORS, SALES, STORES

NUM_SLICES = 4
MIDNIGHT = datetime(2025, 2, 1)


def split_into_random_slices(feed_df):
    sliced_df = feed_df.withColumn("slice", floor(rand(seed=1) * NUM_SLICES))
    return [
        sliced_df.filter(col("slice") == slice_id).drop("slice")
        for slice_id in range(NUM_SLICES)
    ]


def test_stream_processes_late_file_with_old_mtime(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "progress")
    for sale_id, age_in_days in enumerate([0, 30]):
        make_pos_feed(spark, make_sale(sale_id)).write.parquet(
            str(landing_dir / str(sale_id))
        )
        for file in (landing_dir / str(sale_id)).iterdir():
            os.utime(file, (0, time.time() - age_in_days * 86_400))
        sales.follow_rejections(
            warehouse, str(landing_dir), checkpoint_dir
        ).awaitTermination()
    assert values(warehouse.read(sales.REJECTION_RATES), "filas") == [2]


def test_running_stream_picks_up_new_crosswalk_mappings(spark, warehouse, tmp_path):
    def write_sale(sale_id):
        df = make_pos_feed(spark, make_sale(sale_id, code="NEW", delivery=sale_id))
        df.coalesce(1).write.parquet(str(tmp_path / "landing"), mode="append")

    write_sale(1)
    stream_dirs = str(tmp_path / "landing"), str(tmp_path / "progress")
    query = sales.follow_sales(warehouse, *stream_dirs, every="100 milliseconds")
    try:
        query.processAllAvailable()
        schema = "sistema string, id_sistema string, sku_unificado string"
        warehouse.insert_new(
            CROSSWALK, make_df(spark, schema, ("pos", "NEW", "PROD_001"))
        )
        write_sale(2)
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(SALES), "id_venta") == [2]
    assert warehouse.read(ERRORS).count() == 1
