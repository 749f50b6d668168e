"""Run every query on realistic, edge-case and empty datasets and compare it with its reference SQL.

The query plans of the final result and of every intermediate write are also checked.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparison import assert_same_table, run_sql
from tests.support.plans import assert_plan_scales, every_step_checked
from trastienda.catalog import discover_queries, load_reference_sql

QUERIES = discover_queries()

# Order-sensitive reports, mapped to the columns used to verify their row order.
SORT_KEYS = {
    "sales_by_store": ["nombre"],
    "sales_by_segment": ["segmento_cliente"],
    "store_revenue_from_raw": ["nombre"],
    "top_products": ["nombre", "categoria"],
    "best_days": ["fecha_venta"],
    "low_stock": ["margen"],
}


@pytest.fixture(scope="module")
def folders(data, awkward_folder, empty_folder) -> dict[str, str]:
    return {
        "realistic": str(data / "sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because each uses few cores."""

    def run_query(name: str, tables: str):
        df = QUERIES[name](spark, folders[tables])
        assert_plan_scales(df)
        return df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with every_step_checked():
        pool = ThreadPoolExecutor(6)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, folders, name, tables):
    result = results[name, tables].result()
    assert result.num_rows or tables != "realistic"
    if sql := load_reference_sql(name):
        expected = run_sql(sql, folders[tables])
        assert_same_table(result, expected)
        for column in SORT_KEYS.get(name, []):
            assert result[column].to_pylist() == expected[column].to_pylist()
