import pytest

from compare import bag
from ledgerloom.plans import history, tracing
from ledgerloom.sources import versions

QUERIES = {"monthly_close_history": history, "report_lineage": tracing, "order_feed_reconciliation": tracing, "bought_together": tracing}


def test_versions_end_when_attributes_change(spark):
    stored = spark.createDataFrame([("a", "North", None)] * 2 + [("b", "South", "x")], "store_id string, region string, store_name string")
    exports = spark.createDataFrame(
        [("s_20260102_1.csv", 2, "a", "North", None),  # nothing new
         ("s_20260103_1.csv", 2, "a", "West", None), ("s_20260103_1.csv", 3, "a", "East", None),  # the last line of a day counts
         ("s_20260105_1.csv", 2, "a", "North", None),  # changed back
         ("s_20260105_1.csv", 3, "c", None, None), ("s_20260106_1.csv", 2, "c", None, None), ("s_20260106_1.csv", 3, None, "West", None)],
        "file_name string, line_no int, store_id string, region string, store_name string")
    got = {(r.id, str(r.valid_from), str(r.valid_to), r.is_current, r.region)
           for r in history.dated_versions(stored, exports, "store_id", ["region", "store_name"]).collect()}
    assert got == {("a", "None", "2026-01-03", False, "North"), ("a", "2026-01-03", "2026-01-05", False, "East"),
                   ("a", "2026-01-05", "None", True, "North"), ("b", "None", "None", True, "South"),
                   ("c", "2026-01-05", "None", True, None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_resync_leaves_no_drift(spark, request, folder, scratch_dir):
    tables = request.getfixturevalue(folder)
    found = {r.order_id: r for r in tracing.tracked_orders_resync(spark, tables, scratch_dir).collect()}
    columns = tracing.ORDER_COLUMNS
    source = {}
    changes = spark.read.parquet(f"{tables}/order_changes.parquet").filter("order_id is not null").collect()
    for r in sorted(changes, key=lambda r: (r.changed_at, r.change_id)):
        source[r.order_id] = None if r["_action"] == "DELETE" else tuple(r[c] for c in columns)
    tracked = tracing.changes.merge_changes(spark, tables).select(*columns).collect()
    want = {}
    for key in source.keys() & {r.order_id for r in tracked}:
        own = [tuple(r) for r in tracked if r.order_id == key]
        stale = [] if source[key] is None else [c for i, c in enumerate(columns) if any(r[i] != source[key][i] for r in own)]
        drift = "deleted" if source[key] is None else "stale" if stale else "duplicated" if len(own) > 1 else None
        if drift:
            want[key] = (drift, len(own), ",".join(stale) or None)
    assert {k: (r.drift, r.tracked_rows, r.stale_columns) for k, r in found.items()} == want and want
    repaired = versions.read_latest(spark, f"{scratch_dir}/repaired").select(*columns).collect()
    expected = [r for r in tracked if r.order_id not in want] + [source[k] for k in want if source[k]]
    assert bag(repaired) == bag(expected)
