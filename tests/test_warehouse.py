"""Tests for warehouse table writes, setup and physical layout."""

import os
import re
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import shop
from tests.support.frames import (
    list_data_files,
    get_table_dir,
    make_df,
    get_physical_plan,
    values,
)
from trastienda.scratch import get_scratch_dir, staging
from trastienda.session import run_concurrently
from trastienda.sources.parquet import read_table
from trastienda.sources.systems import CRM, POS, SOURCES, WEB
from trastienda.swaps import IncompleteSwapError
from trastienda.tables.declaration import (
    HashPartitioning,
    PeriodPartitioning,
    Field,
    Table,
)
from trastienda.tables.star import (
    CALENDAR,
    CUSTOMERS,
    ERRORS,
    SALES,
    STORES,
    WATERMARKS,
)
from trastienda.warehouse import calendar, layout
from trastienda.warehouse.partitions import PERIODS
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.setup import count_catalog_rows, set_up_warehouse
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.views import VIEWS
from trastienda.warehouse.watermarks import save_watermark, read_watermark, seed_marks

NOTES = Table(
    "notas",
    "A dated table with a key of its own",
    (Field("id", "bigint"), Field("day", "date"), Field("text", "string")),
    key=("id",),
    partitioning=PeriodPartitioning("day"),
)
JANUARY = date(2025, 1, 20)
FEBRUARY = date(2025, 2, 20)


def test_upsert_rewrites_only_partitions_with_changed_rows(spark, empty_warehouse):
    warehouse = empty_warehouse
    warehouse.upsert(
        NOTES, make_df(spark, NOTES, (1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, None))
    )
    files_before = list_data_files(warehouse)
    batch = [(1, None, "a"), (2, JANUARY, None), (3, JANUARY, "c"), (4, JANUARY, "d")]

    warehouse.upsert(NOTES, make_df(spark, NOTES, *batch), update=["text"])

    expected = [
        (1, JANUARY, "a"),
        (2, FEBRUARY, None),
        (3, None, "c"),
        (4, JANUARY, "d"),
    ]
    assert values(warehouse.read(NOTES)) == expected
    assert files_before & list_data_files(warehouse) == {
        file for file in files_before if str(JANUARY) in file
    }


@pytest.mark.parametrize("period", PERIODS)
def test_random_upserts_match_dict_reference_model(spark, tmp_path, period):
    rng, expected = Random(6), {}
    warehouse = Warehouse(spark, str(tmp_path), period=period)
    days = [JANUARY, date(2025, 1, 1), FEBRUARY, None]
    for _ in range(4):
        keys = rng.sample(range(-5, 15), 8)
        batch = [(key, rng.choice(days), rng.choice(["a", "", None])) for key in keys]
        for key, day, text in batch:
            expected[key] = (key, expected.get(key, (key, day))[1], text)

        warehouse.upsert(NOTES, make_df(spark, NOTES, *batch), update=["text"])

        assert values(warehouse.read(NOTES)) == sorted(expected.values())


def test_failed_partition_overwrite_leaves_table_unchanged(spark, empty_warehouse):
    rows = [(1, JANUARY, "a"), (2, FEBRUARY, "b")]
    empty_warehouse.append(NOTES, make_df(spark, NOTES, *rows))
    failing_expr = when(col("id") == 2, raise_error("lost")).otherwise("new")
    with pytest.raises(Exception, match="lost"):
        updated_df = empty_warehouse.read(NOTES).withColumn("text", failing_expr)
        empty_warehouse.replace_partitions(NOTES, updated_df)
    assert values(empty_warehouse.read(NOTES)) == rows


def test_orphan_files_from_killed_write_are_not_committed(spark, empty_warehouse):
    empty_warehouse.append(NOTES, make_df(spark, NOTES, (1, JANUARY)))
    table_dir = get_table_dir(empty_warehouse, NOTES)
    partition = f"day={JANUARY}"
    shutil.copytree(
        table_dir / partition,
        table_dir / "_temporary/0/task_2025_0001_m_000000" / partition,
    )
    for orphan_file in (table_dir / "_temporary").rglob("part-*"):
        shutil.copy(orphan_file, orphan_file.with_name("part-left-behind.parquet"))

    empty_warehouse.append(NOTES, make_df(spark, NOTES, (2, JANUARY)))

    assert values(empty_warehouse.read(NOTES), "id") == [1, 2]


def test_incomplete_partition_swap_blocks_reads_and_writes(spark, empty_warehouse):
    empty_warehouse.append(NOTES, make_df(spark, NOTES, (1, JANUARY), (2, JANUARY)))
    partition_dir = get_table_dir(empty_warehouse, NOTES) / f"day={JANUARY}"
    shutil.copytree(
        partition_dir,
        partition_dir.parent / ".spark-staging-killed" / partition_dir.name,
    )
    for operation in (
        partial(
            empty_warehouse.upsert, NOTES, make_df(spark, NOTES, (1, JANUARY, "a"))
        ),
        partial(empty_warehouse.append, NOTES, make_df(spark, NOTES, (3, JANUARY))),
        partial(empty_warehouse.read, NOTES),
        partial(read_table, spark, empty_warehouse.location, NOTES),
    ):
        with pytest.raises(IncompleteSwapError, match=partition_dir.name):
            operation()


def test_reopened_warehouse_keeps_original_partitioning(spark, tmp_path):
    later_date = date(2025, 2, 21)
    customers_df = make_df(spark, CUSTOMERS, *zip(range(50)))
    monthly = Warehouse(spark, str(tmp_path), period="month", hash_folders=3)
    monthly.append(
        NOTES, make_df(spark, NOTES, (1, JANUARY), (2, later_date), (3, FEBRUARY))
    )
    monthly.append(CUSTOMERS, customers_df)
    files_before = list_data_files(monthly)

    reopened = Warehouse(spark, str(tmp_path))
    reopened.upsert(NOTES, make_df(spark, NOTES, (2, later_date, "b")), ["text"])
    reopened.upsert(
        CUSTOMERS, make_df(spark, "id_cliente int, segmento string", (7, "vip"))
    )

    assert (len(files_before), len(files_before & list_data_files(reopened))) == (5, 3)
    assert values(reopened.read_days(NOTES, [later_date])) == [(2, later_date, "b")]
    assert values(reopened.read(NOTES, since=later_date), "id") == [2]
    assert values(reopened.read(CUSTOMERS), "segmento") == [None] * 49 + ["vip"]


@pytest.mark.parametrize("period", PERIODS)
def test_write_clustered_overwrites_entire_table(spark, tmp_path, period):
    warehouse = Warehouse(spark, str(tmp_path), period=period)
    for rows in (
        [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, None, "c")],
        [(4, JANUARY, "d")],
        [],
    ):
        layout.write_clustered(warehouse, {NOTES: make_df(spark, NOTES, *rows)})
        assert values(warehouse.read(NOTES)) == rows


def test_null_keys_are_rejected(spark, warehouse):
    files_before = list_data_files(warehouse)
    for write in (warehouse.insert_new, warehouse.upsert):
        with pytest.raises(Exception, match="dim_cliente takes no null in its key"):
            write(CUSTOMERS, make_df(spark, "id_cliente bigint", (9,), (None,)))
    assert list_data_files(warehouse) == files_before


def test_subpartitioned_log_compacts_and_prunes_partitions_per_key(
    spark, empty_warehouse
):
    log_table = replace(NOTES, subpartitioning=HashPartitioning("id", run=2))
    rows = [(key, day, "a") for key in (0, 2, 4) for day in (JANUARY, FEBRUARY)]
    for _ in range(2):
        empty_warehouse.append(log_table, make_df(spark, log_table, *rows))

    layout.recluster(empty_warehouse, [log_table])

    assert len(list_data_files(empty_warehouse)) == len(rows)
    start_dates_df = make_df(spark, log_table, (0, JANUARY), (2, FEBRUARY))
    pruned_df = empty_warehouse.read_onward(log_table, start_dates_df, "day")
    assert values(pruned_df, "id", "day") == sorted(
        [(0, JANUARY), (0, FEBRUARY), (2, FEBRUARY)] * 2
    )
    assert "DataFilters: []" in get_physical_plan(pruned_df)


def test_insert_new_defaults_missing_columns_and_keeps_existing_rows(
    spark, empty_warehouse
):
    empty_warehouse.insert_new(CUSTOMERS, make_df(spark, "id_cliente int", (1,), (1,)))
    with_flag_df = make_df(
        spark, "id_cliente bigint, activo boolean", (1, False), (2, None)
    )
    empty_warehouse.insert_new(CUSTOMERS, with_flag_df)
    assert values(empty_warehouse.read(CUSTOMERS), "id_cliente", "activo") == [
        (1, True),
        (2, None),
    ]


def test_quarantine_appends_only_occurrences_not_already_stored(spark, empty_warehouse):
    def quarantine_texts(source, *texts):
        quarantine(empty_warehouse, source, make_df(spark, "text string", *zip(texts)))

    quarantine_texts(POS, "a", "a", None)
    quarantine_texts(POS, "a", "a", "a", "a", None)
    quarantine_texts(CRM, "a")

    errors = empty_warehouse.read(ERRORS)
    assert values(
        errors.groupBy("fuente", "registro_json", "error_descripcion").count()
    ) == [
        ("crm", '{"text":"a"}', "desconocido", 1),
        ("pos_ventas", '{"text":"a"}', "desconocido", 4),
        ("pos_ventas", '{"text":null}', "desconocido", 1),
    ]
    assert values(errors, "id_error") == [1, 2, 3, 4, 5, 6]


def test_watermark_is_monotonic(empty_warehouse):
    assert read_watermark(empty_warehouse, POS) is None
    save_watermark(empty_warehouse, POS, datetime(2025, 3, 9, 2, 30), 7)
    save_watermark(empty_warehouse, POS, datetime(2025, 3, 1), 8)
    seed_marks(empty_warehouse)

    watermarks = {row[0]: row[1:] for row in values(empty_warehouse.read(WATERMARKS))}
    assert watermarks[POS.name] == (
        datetime(2025, 3, 9, 2, 30),
        empty_warehouse.clock(),
        7,
    )
    assert watermarks[WEB.name] == (WEB.first_mark, empty_warehouse.clock(), 0)


def test_sources_can_save_watermarks_concurrently(spark, empty_warehouse):
    def advance_watermark(source):
        for minute in range(1, 26):
            watermark = source.first_mark + timedelta(minutes=minute)
            save_watermark(empty_warehouse, source, watermark, minute)

    run_concurrently(spark, *(partial(advance_watermark, source) for source in SOURCES))
    assert values(empty_warehouse.read(WATERMARKS), "registros_procesados") == [
        25
    ] * len(SOURCES)


def test_calendar_extends_by_full_years_and_preserves_holidays(spark, empty_warehouse):
    new_year = calendar.build_calendar(spark).filter("fecha = '2025-01-01'")
    empty_warehouse.append(CALENDAR, new_year.withColumn("es_festivo", lit(True)))

    calendar.cover_sales(
        empty_warehouse, make_df(spark, "fecha_venta date", (date(2024, 6, 1),))
    )

    days = {row.fecha: row for row in empty_warehouse.read(CALENDAR).collect()}
    assert empty_warehouse.read(CALENDAR).count() == len(days) == 366 + 365
    assert [day for day, row in days.items() if row.es_festivo] == [date(2025, 1, 1)]
    assert sum(row.es_fin_semana for row in days.values() if row.anio == 2025) == 104
    sunday = days[date(2025, 1, 5)]
    last_monday = days[date(2025, 12, 29)]
    assert (sunday.dia_semana, sunday.nombre_dia) == (1, "Sunday   ")
    assert (last_monday.anio, last_monday.semana) == (2025, 1)


def test_setup_resumes_partial_run_and_catalog_reflects_later_writes(spark, tmp_path):
    seeds = shop.make_dimensions(spark)
    location = os.path.relpath(tmp_path / "the shop's data")
    Warehouse(spark, location).append(
        STORES, make_df(spark, STORES, (3, "Stored first"))
    )

    warehouse = set_up_warehouse(spark, "tienda", location, seeds)

    row_counts = dict(values(count_catalog_rows(warehouse), "objeto", "filas"))
    assert (len(row_counts), row_counts["dim_tienda"], row_counts["producto_map"]) == (
        11,
        3,
        8,
    )
    assert (
        spark.catalog.getTable("tienda.ventas_consolidadas").description
        == SALES.comment
    )
    columns = {
        c.name: c for c in spark.catalog.listColumns("tienda.ventas_consolidadas")
    }
    for field in SALES.fields:
        column = columns[field.name]
        assert (column.dataType, column.description or "") == (
            field.type,
            field.comment,
        )
    files_before = list_data_files(warehouse)
    set_up_warehouse(spark, "tienda", location, seeds)
    assert list_data_files(warehouse) == files_before

    warehouse.append(SALES, make_df(spark, SALES, (1, JANUARY, 3)))
    assert values(spark.table("tienda.v_ventas_detalle"), "nombre_tienda") == [
        "Stored first"
    ]
    assert values(
        spark.table("tienda.v_ventas_resumen_diario"), "num_transacciones"
    ) == [1]

    Warehouse(spark, location).append(SALES, make_df(spark, SALES, (2, FEBRUARY, 3)))
    Warehouse(spark, location, "tienda")
    assert spark.table("tienda.v_ventas_detalle").count() == 2

    view_dfs = (spark.table(f"tienda.{view.name}") for view in VIEWS)
    for df in (*view_dfs, read_table(spark, location, SALES)):
        plan = get_physical_plan(df.filter(f"fecha_venta = DATE'{JANUARY}'"))
        assert re.search(rf"PartitionFilters: [^]]*fecha_venta#\d+ = {JANUARY}", plan)


def test_clustering_preserves_rows_and_enables_data_skipping(
    spark, tmp_path, awkward_folder
):
    monthly = Warehouse(spark, str(tmp_path), period="month")
    table_dfs = {
        table: read_table(spark, awkward_folder, table) for table in layout.LARGE_TABLES
    }
    layout.write_clustered(monthly, table_dfs)
    layout.write_clustered(monthly, table_dfs)
    layout.recluster(monthly)

    for table, df in table_dfs.items():
        assert values(monthly.read(table)) == values(df)
    for file in get_table_dir(monthly, SALES).rglob("part-*.parquet"):
        sort_keys = list(
            zip(*pq.read_table(file).select(SALES.sort_by).to_pydict().values())
        )
        assert sort_keys == sorted(sort_keys)
    plan = get_physical_plan(monthly.read_days(SALES, [date(2024, 12, 31)]))
    assert (
        "2024-12-01"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "EqualTo(fecha_venta,2024-12-31)" in plan


def test_clustered_sales_bloom_filters_exclude_absent_hash(spark, data, tmp_path):
    monthly = Warehouse(spark, str(tmp_path), period="month")
    layout.write_clustered(
        monthly, {SALES: read_table(spark, str(data / "sf0.01"), SALES)}
    )
    file_glob = f"{get_table_dir(monthly, SALES)}/*/part-*.parquet"
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file_glob}', 'dedup_hash', 'aa')"
    assert set(duckdb.sql(probe_sql).fetchall()) == {(True,)}


def test_staging_writes_to_scratch_dir_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        [file] = stage(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert (
            path.is_relative_to(get_scratch_dir(spark).removeprefix("file:"))
            and path.exists()
        )
    assert not path.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
