"""Tests for reading landing folders. All personal data and malformed files are synthetic."""

import json
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.frames import new_session_with_conf, values
from trastienda.files import make_dirs
from trastienda.plans.sales_load import LoadReport, load_sales_folder
from trastienda.sources.csv_files import read_crm_csv, read_pos_csv
from trastienda.sources.ingest import to_feed_rows, ingest_folder, ingest_table
from trastienda.sources.json_files import read_inventory_json, read_web_json
from trastienda.sources.landing import filter_files_by_source
from trastienda.sources.parquet import read_table
from trastienda.sources.systems import POS, SOURCES
from trastienda.swaps import IncompleteSwapError
from trastienda.tables.feeds import LANDED_FILES, POS_RECORD
from trastienda.tables.star import ERRORS, SALES
from trastienda.warehouse.watermarks import read_watermark

HEADER = ",".join(POS_RECORD.columns)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes files to a landing folder, with mtimes one second apart."""

    def write_files(files: dict[str, str]) -> str:
        folder = tmp_path / "landing"
        folder.mkdir()
        for mtime, (name, content) in enumerate(files.items(), 1):
            Path(folder, name).write_bytes(content.encode())
            os.utime(folder / name, (mtime, mtime))
        return str(folder)

    return write_files


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_ingest_folder_matches_ingest_table(
    spark, empty_warehouse, awkward_folder, land, source
):
    files_df = read_table(spark, awkward_folder, LANDED_FILES)
    folder = land(
        {
            f"{file_id}.txt": text
            for file_id, text in values(filter_files_by_source(files_df, source))
        }
    )

    from_folder = ingest_folder(empty_warehouse, source, folder)

    corrupt_count = from_folder.count() - to_feed_rows(from_folder, source).count()
    assert (
        values(empty_warehouse.read(ERRORS), "fuente")
        == [source.name] * corrupt_count
        != []
    )
    from_table = ingest_table(empty_warehouse, source, files_df)
    rows = [
        sorted(map(str, df.drop("id_archivo").collect()))
        for df in (from_folder, from_table)
    ]
    assert rows[0] == rows[1]


def test_line_numbers_are_preserved_across_file_splits(spark, land):
    lines = [
        f"{line_number},,,,{'x' * (line_number % 40)},,"
        for line_number in range(2, 400)
    ]
    folder = land({"large.csv": "\r\n".join([HEADER, *lines])})
    records = read_pos_csv(
        new_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": 700}), folder
    )
    assert values(records, "linea", "id_venta") == [
        (line_number, line_number) for line_number in range(2, 400)
    ]


def test_initial_load_processes_files_in_arrival_order(warehouse, land):
    first = (
        f"{HEADER}\r\n1,2020-01-01 08:00:00,5,,POS_SKU_789,1,2.675\r\n\r\nbroken,line"
    )
    second = f"{HEADER}\n1,2020-01-01 07:00:00,5,,POS_SKU_789,9,1\n2,2020-01-02 00:00:00,5,,?,1,1\n"
    folder = land(
        {"z.csv": "\N{ZERO WIDTH NO-BREAK SPACE}" + first, "a.csv": second, "b.csv": ""}
    )

    for _ in range(2):
        assert load_sales_folder(warehouse, folder) == LoadReport(
            3, 1, 1, 1, datetime(2020, 1, 2)
        )
        assert values(warehouse.read(SALES), "id_venta", "total_venta") == [
            (1, Decimal("2.68"))
        ]
        errors = values(warehouse.read(ERRORS), "error_descripcion", "registro_json")
        assert [reason for reason, _ in errors] == [
            "Producto ? no encontrado en mapeo",
            "linea corrupta",
        ]
    corrupt_record = json.loads(errors[1][1])
    assert (corrupt_record["linea"], corrupt_record["texto"]) == (4, "broken,line")
    assert read_watermark(warehouse, POS) == POS.first_mark


def test_incomplete_swap_aborts_ingestion_before_quarantining(spark, warehouse, land):
    folder = land({"a.csv": f"{HEADER}\nbroken,line"})
    make_dirs(spark, f"{warehouse.path(SALES)}/.spark-staging-1/fecha_venta=2020-01-01")

    with pytest.raises(IncompleteSwapError):
        load_sales_folder(warehouse, folder)
    with pytest.raises(IncompleteSwapError):
        ingest_folder(warehouse, POS, folder)

    assert warehouse.read(ERRORS).isEmpty()


def test_quoted_csv_fields_are_unescaped_with_content_preserved(spark, land):
    long_name = 'a ""b"", ' * 20_000
    lines = ["header", '1," Pérez, ""Ana""",,VIP,2025-01-10', f'2,"{long_name}",,,']
    records = values(
        read_crm_csv(spark, land({"crm.csv": "\n".join(lines)})).drop("id_archivo")
    )
    assert records == [
        (2, 1, ' Pérez, "Ana"', None, "VIP", date(2025, 1, 10), None, None),
        (3, 2, long_name.replace('""', '"'), None, None, None, None, None),
    ]


def test_json_array_and_json_lines_parse_to_same_events(spark, land):
    purchase = {
        "event_type": "purchase",
        "timestamp": "2025-01-15T08:30:15.789-03:00",
        "user_id": "not a number",
        "items": [
            {"product_id": "A", "quantity": 2, "price": 25.5, "unknown": {}},
            None,
        ],
    }
    line = json.dumps(purchase)
    folder = land(
        {
            "array.json": "\N{ZERO WIDTH NO-BREAK SPACE}"
            + json.dumps([purchase], indent=2),
            "lines.json": f"\n{line}\r\n",
            "lines.jsonl": f"\N{ZERO WIDTH NO-BREAK SPACE}{line}\r\n\n{line[:-1]}",
        }
    )
    events = (
        read_web_json(spark, folder)
        .orderBy("error")
        .select("ts", "user_id", "items", "texto")
    )
    expected = (
        datetime(2025, 1, 15, 11, 30, 15, 789000),
        None,
        [("A", 2, Decimal("25.50")), None],
    )
    assert events.collect() == [(*expected, None)] * 3 + [(None, None, None, line[:-1])]


def test_web_json_format_is_detected_from_content_not_extension(spark, land):
    events = [{"user_id": user_id} for user_id in range(400)]
    folder = land(
        {
            "array.jsonl": "\n " + json.dumps(events[:100], indent=2),
            "lines.json": "\n".join(map(json.dumps, events[100:])),
        }
    )
    small_split_session = new_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": 1_000}
    )
    assert values(read_web_json(small_split_session, folder), "user_id", "linea") == [
        (user_id, 1 + user_id - 100 * (user_id >= 100)) for user_id in range(400)
    ]
