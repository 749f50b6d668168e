"""Tests for validating the declared constraints of every warehouse table."""

from datetime import date

from tests.support.frames import make_df, values
from trastienda.quality.constraints import check_not_null, check_ranges
from trastienda.quality.integrity import build_integrity_report
from trastienda.tables.star import CALENDAR, CROSSWALK, STAR_SCHEMA, STORES, WATERMARKS


def test_all_null_row_violates_not_null_on_key_and_required_columns(spark):
    violations = [
        values(check_not_null(make_df(spark, t, ()), t), "columna") for t in STAR_SCHEMA
    ]
    assert violations[STAR_SCHEMA.index(WATERMARKS)] == ["fuente", "ultimo_timestamp"]
    assert sum(map(len, violations)) == 9 + 28


def test_calendar_range_checks_enforce_lower_and_upper_bounds(spark):
    calendar_df = make_df(
        spark,
        CALENDAR,
        {
            "fecha": date(2025, 1, 1),
            "mes": 1,
            "dia": 31,
            "trimestre": 4,
            "dia_semana": None,
        },
        {
            "fecha": date(2025, 1, 2),
            "mes": 13,
            "dia": 0,
            "trimestre": 5,
            "dia_semana": 8,
        },
    )
    assert values(check_ranges(calendar_df, CALENDAR), "columna", "valor") == [
        ("dia", 0),
        ("dia_semana", 8),
        ("mes", 13),
        ("trimestre", 5),
    ]


def test_integrity_report_counts_violations_by_type(spark):
    tables = {table: make_df(spark, table) for table in STAR_SCHEMA}
    store_rows = [(1, None), (1, "x" * 101), (2, "ñ" * 100, "", "", "Outlet")]
    tables[STORES] = make_df(spark, STORES, *store_rows)
    tables[CROSSWALK] = make_df(
        spark, CROSSWALK, (1, "pos", "A", "gone"), (2, "pos", "A", "gone")
    )
    assert values(build_integrity_report(tables)) == [
        ("dim_tienda", "dominio", "tipo", 1),
        ("dim_tienda", "nulo", "nombre", 1),
        ("dim_tienda", "tamano", "nombre", 1),
        ("dim_tienda", "unicidad", "id_tienda", 2),
        ("producto_map", "clave_foranea", "sku_unificado", 2),
        ("producto_map", "unicidad", "sistema,id_sistema", 2),
    ]
