import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from ledgerloom.functions.json_paths import int_field, money_field, text_field
from ledgerloom.plans import events
from ledgerloom.plans import sql as plan_sql
from ledgerloom.sources import documents as docs

EVENT_QUERIES = [n for n in plan_sql.names() if hasattr(events, n)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", EVENT_QUERIES)
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(events, name)(spark, tables)
    assert_same_rows(df, duck(tables), plan_sql.statement(name))


def test_documents_round_trip(spark, odd_dir):
    files = spark.read.parquet(f"{odd_dir}/order_event_files.parquet")
    got = {(r.file_name, r.element_index): json.loads(r.j) for r in
           docs.documents(files).select("file_name", "element_index", F.to_json("payload").alias("j")).collect()}
    want, bad = {}, set()
    for r in files.collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            bad.add(r.file_name)
            continue
        if not isinstance(body, list):
            bad.add(r.file_name)
            continue
        for i, el in enumerate(body):
            want[(r.file_name, i)] = el
    assert got == want
    assert {r.file_name for r in docs.unreadable_files(files).collect()} == bad


def test_typed_field_reads(spark):
    # Made-up order documents covering each JSON shape a field can take.
    body = json.dumps([
        {"order_id": "O1", "q": 3, "p": 12.345, "t": "x"},
        {"order_id": 17, "q": "4", "p": "9.99", "t": {"a": 1}},
        {"Order_ID": "O3", "q": 2.5, "p": None, "t": [1]},
        {"order_id": None, "q": "2.5", "p": 5, "t": True},
        {"q": 4.0, "p": 0.005},
    ])
    files = spark.createDataFrame([("f.json", None, body)], "file_name string, loaded_at timestamp_ntz, body string")
    d = docs.documents(files)
    p = F.col("payload")
    rows = d.orderBy("element_index").select(text_field(p, "order_id"), int_field(p, "q"),
                                             money_field(p, "p"), text_field(p, "t")).collect()
    got = [tuple(r) for r in rows]
    assert [g[0] for g in got] == ["O1", "17", None, None, None]
    assert [g[1] for g in got] == [3, 4, None, None, 4]
    assert [str(g[2]) if g[2] is not None else None for g in got] == ["12.35", None, None, "5.00", "0.01"]
    assert [g[3] for g in got] == ["x", None, None, "true", None]
