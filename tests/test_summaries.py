"""Check that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support.frames import values
from trastienda.mining import queries
from trastienda.mining.summaries import (
    CUSTOMER_SKETCHES,
    PERCENTILES,
    estimate_distinct_customers,
    store_customer_sketches,
)
from trastienda.sources.parquet import read_table
from trastienda.tables.star import SALES


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data, awkward_folder) -> str:
    return str(data / "sf0.1") if request.param == "realistic" else awkward_folder


def approx_distinct_count(customer_ids: list):
    return pytest.approx(len(set(customer_ids) - {None}), rel=0.05, abs=2)


def test_distinct_customers_are_estimated_for_every_grouping_set(spark, folder):
    sales = read_table(spark, folder, SALES)
    customer_ids = defaultdict(list)
    for store, day, customer_id in values(
        sales, "id_tienda", "fecha_venta", "id_cliente"
    ):
        month = day.replace(day=1)
        for group in [(store, month), (store, None), (None, month), (None, None)]:
            customer_ids[group].append(customer_id)

    estimates = values(queries.approx_unique_customers(spark, folder))

    assert len(estimates) == len(customer_ids)
    for store, month, count, estimate in estimates:
        assert (count, estimate) == (
            len(customer_ids[store, month]),
            approx_distinct_count(customer_ids[store, month]),
        )


def test_incrementally_stored_sketches_merge_over_any_date_range(
    spark, data, empty_warehouse
):
    sales = read_table(spark, str(data / "sf0.01"), SALES)
    store_customer_sketches(
        empty_warehouse, sales.filter("fecha_venta <= '2024-12-20'")
    )
    store_customer_sketches(
        empty_warehouse, sales.filter("fecha_venta >= '2024-12-15'")
    )

    predicate = "fecha_venta BETWEEN '2024-12-10' AND '2025-01-03' AND id_tienda < 120"
    estimate = (
        empty_warehouse.read(CUSTOMER_SKETCHES)
        .filter(predicate)
        .agg(estimate_distinct_customers())
    )
    assert values(estimate) == [
        approx_distinct_count(values(sales.filter(predicate), "id_cliente"))
    ]


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sales = read_table(spark, folder, SALES)
    amounts = defaultdict(list)
    for store, segment, amount in values(
        sales, "id_tienda", "segmento_cliente", "total_venta"
    ):
        amounts[store, segment].append(amount)

    quantiles = values(queries.approx_ticket_quantiles(spark, folder))

    assert len(quantiles) == len(amounts)
    for store, segment, count, *estimates in quantiles:
        group_amounts = amounts[store, segment]
        tolerance = 0.002 * count + 1
        assert count == len(group_amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            min_rank = bisect_left(group_amounts, estimate) + 1
            max_rank = bisect_right(group_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
