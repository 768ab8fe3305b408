import pytest

from compare import assert_same_rows, duck
from ledgerloom.plans import audit, sales
from ledgerloom.plans import sql as plan_sql

AUDIT_QUERIES = [n for n in plan_sql.names() if hasattr(audit, n)]
ORDERED = {"rejection_histogram"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", AUDIT_QUERIES)
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(audit, name)(spark, tables)
    assert_same_rows(df, duck(tables), plan_sql.statement(name), ordered=name in ORDERED)


def test_rejected_records_rows_and_single_run_time(spark, odd_dir):
    df = audit.rejected_records(spark, odd_dir)
    assert df.select("processed_at").distinct().count() == 1
    sql = ("SELECT * FROM (" + "SELECT *, concat_ws(',', CASE WHEN order_id IS NULL THEN 'missing_order_id' END, "
           "CASE WHEN quantity <= 0 THEN 'invalid_quantity' END, CASE WHEN product_id IS NULL THEN 'missing_product_id' END, "
           "CASE WHEN " + _ts_sql("order_ts") + " IS NULL THEN 'invalid_date' END) AS rejection_reason FROM raw_orders"
           ") WHERE rejection_reason <> ''")
    assert_same_rows(df.drop("processed_at"), duck(odd_dir), sql)


def _ts_sql(c):
    return (f"coalesce(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match({c}, "
            f"'\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') THEN try_strptime({c}, '%m/%d/%Y %H:%M') END)")


def test_reconcile_by_difference_adds_up_and_appends(spark, odd_dir, scratch_dir):
    log = f"{scratch_dir}/log"
    first = audit.reconcile_by_difference(spark, odd_dir, log_path=log).first()
    audit.reconcile_by_difference(spark, odd_dir, log_path=log)
    assert first.source_rows == first.target_rows + first.rejected_rows
    assert first.target_rows == sales.orders_enriched(spark, odd_dir).count()
    assert first.accepted_after_cleaning == sales.clean_orders_strict(spark, odd_dir).count()
    assert spark.read.parquet(log).count() == 2


def test_reconcile_by_count_counts_each_side(spark, odd_dir, scratch_dir):
    row = audit.reconcile_by_count(spark, odd_dir, log_path=f"{scratch_dir}/log").first()
    assert row.source_rows == spark.read.parquet(f"{odd_dir}/raw_orders.parquet").count()
    assert row.accepted_rows == row.target_rows == sales.clean_orders_latest(spark, odd_dir).count()
    assert row.rejected_rows == audit.rejected_records(spark, odd_dir).count()


def test_waterfall_adds_up(spark, odd_dir):
    steps = audit.cleaning_waterfall(spark, odd_dir).orderBy("step_no").collect()
    for prev, cur in zip(steps, steps[1:]):
        assert cur.remaining == prev.remaining - cur.dropped
    assert steps[-1].remaining == sales.clean_orders_strict(spark, odd_dir).count()
