import os
import subprocess
import sys
import threading
from pathlib import Path

from pyspark.sql import functions as F

from ledgerloom.plans import source_loads
from ledgerloom.plans.source_loads import SourceLoads

# Made-up landing files: quoted, malformed and repeated lines, a swapped header, and documents of all kinds.
FILES = {
    "landing/2026/01/orders_1.csv": "order_id,quantity,unit_price\nO1,2,3.50\nO2,three,1\nO2,1,1,9\n\nO1,2,3.50\n",
    "landing/2026/01/orders_2.csv": "order_id,quantity\n",
    "reference/customers/c_1.csv": 'customer_name,customer_id,segment,city,created_date\n"Ann, B",C1,NULL,"",x\nC2,2\n',
    "reference/products/p_1.csv": "product_id,product_name,category,unit_price,active_flag\nP1,Pen,Office,9.5 ,TRUE\nP2,Cup,Home,9.50,TRUE\n",
    "reference/stores/s_1.csv": "store_id,store_name,region\nST1, North ,North\nST1, North ,North\n",
    "events/a.json": '[{"order_id": "O1",\n "order_id": "O2"},\n 5]\n',
    "events/cut.json": '[{"order_id": "O1"}, {"order_',
    "events/object.json": '{"order_id": "O1"}',
    "events/empty.json": "[]",
    "notes.txt": "belongs to no source",
}


def land(root, names):
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write(FILES[name])


def counts(loads):
    return {(r["tbl"], r["file_name"]): (r["row_parsed"], r["row_count"], r["error_count"]) for r in loads.files().collect()}


WANT = {
    ("orders", "landing/2026/01/orders_1.csv"): (4, 2, 2), ("orders", "landing/2026/01/orders_2.csv"): (0, 0, 0),
    ("customers", "reference/customers/c_1.csv"): (2, 1, 1), ("products", "reference/products/p_1.csv"): (2, 1, 1),
    ("stores", "reference/stores/s_1.csv"): (2, 2, 0), ("order_events", "events/a.json"): (2, 2, 0),
    ("order_events", "events/cut.json"): (0, 0, 1), ("order_events", "events/object.json"): (0, 0, 1),
    ("order_events", "events/empty.json"): (0, 0, 0),
}


def test_each_file_is_loaded_once(spark, scratch_dir):
    names = list(FILES)
    root = f"{scratch_dir}/landing-root"
    loads = SourceLoads(spark, root, f"{scratch_dir}/raw")
    land(root, names[:3])
    assert loads.run() == 0
    land(root, names)
    assert loads.run() == 1
    before = counts(loads)
    assert before == WANT
    assert loads.run() == -1 and counts(loads) == before
    assert {r["tbl"]: r["row_count"] for r in loads.row_counts().collect()} == {
        "orders": 2, "customers": 1, "products": 1, "stores": 2, "order_events": 2}
    customer = loads.table("customers").first()
    assert (customer["customer_id"], customer["customer_name"], customer["segment"], customer["city"]) == ("C1", "Ann, B", None, None)
    events = loads.table("order_events")
    assert events.filter("loaded_at is null").count() == 0
    assert sorted(r[0] for r in events.select(F.col("payload").cast("string")).collect()) == ["5", '{"order_id":"O2"}']


def test_a_run_that_dies_between_tables_loads_nothing(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/landing-root"
    land(root, list(FILES))
    loads = SourceLoads(spark, root, f"{scratch_dir}/raw")

    def die(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(source_loads.JsonSource, "read", die)
    try:
        loads.run()
    except OSError:
        pass
    assert loads.files().count() == 0 and loads.table("orders").count() == 0
    monkeypatch.undo()
    assert loads.run() == 0 and counts(loads) == WANT
    assert loads.table("orders").count() == 2


def test_loads_run_from_another_thread(spark, scratch_dir):
    root, out = f"{scratch_dir}/landing-root", []
    land(root, list(FILES))
    thread = threading.Thread(target=lambda: out.append(SourceLoads(spark, root, f"{scratch_dir}/raw").run()))
    thread.start()
    thread.join()
    assert out == [0]


#: A session of its own, because documents this large need more memory than the others.
LARGE = """
import sys
from pyspark.sql import SparkSession, functions as F
from ledgerloom.sources import documents

spark = (SparkSession.builder.master("local[1]").config("spark.driver.memory", "8g").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
# The number of the row keeps the planner from working out the texts itself.
document = F.concat(F.lit('{"note": "'), F.repeat(F.lit("x"), F.lit(2_000)), F.lit('", "row": '), F.col("id"), F.lit("}"))
body = F.concat(F.lit("["), F.repeat(F.concat(document, F.lit(",")), F.lit(68_000)), document, F.lit("]"))
files = spark.range(2).select(F.col("id").cast("string").alias("file_name"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                              F.when(F.col("id") == 0, body).otherwise(F.left(body, F.length(body) - 900)).alias("body"))
assert files.select(F.min(F.length("body"))).first()[0] > 128 << 20
assert [tuple(r) for r in documents.documents(files).groupBy("file_name").count().collect()] == [("0", 68_001)]
assert [r["file_name"] for r in documents.unreadable_files(files).collect()] == ["1"]
"""


def test_an_array_larger_than_one_variant_loads_in_full(scratch_dir):
    done = subprocess.run([sys.executable, "-c", LARGE, scratch_dir], capture_output=True, text=True, timeout=240,
                          cwd=Path(__file__).resolve().parents[1])
    assert done.returncode == 0, done.stderr[-2_000:]
