import pytest

from compare import assert_same_rows, duck
from ledgerloom.plans import sales
from ledgerloom.plans import sql as plan_sql

SALES_QUERIES = [n for n in plan_sql.names() if hasattr(sales, n)]
ORDERED = {"revenue_by_store", "top_products", "recent_orders_page"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SALES_QUERIES)
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(sales, name)(spark, tables)
    assert_same_rows(df, duck(tables), plan_sql.statement(name), ordered=name in ORDERED)
