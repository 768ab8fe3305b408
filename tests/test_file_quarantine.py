import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import bag
from ledgerloom.plans import audit, cleaning
from ledgerloom.sources import versions
from ledgerloom.sources.tables import RAW_ORDERS_SCHEMA
from ledgerloom.streaming.file_quarantine import FileQuarantine


def row(order_id, order_ts="2026-01-01 10:00:00", quantity=1, product_id="P1", customer_id="C1",
        updated_ts="2026-01-01 10:00:00"):
    return [order_id, order_ts, customer_id, product_id, "S1", quantity, Decimal("1.00"), updated_ts, None]


# Made-up landed files: every rule, duplicates across files, a null id and odd times.
FILES = [
    [row("A"), row("B", order_ts="2/30/2026 1:00"), row("C", quantity=0), row(None), row("D", customer_id="C99999")],
    [row("A", updated_ts="1/2/2026 9:00"), row("E", product_id=None), row(None, quantity=-1), row("F")],
    [row("A", updated_ts="2026-01-02 09:00:00"), row("F", quantity=None), row("G", customer_id=None),
     row("H", order_ts="2026-01-01T10:00:00")],
]


def land(spark, root, i, rows, extra=None):
    path = f"{root}/landed_file=f{i}"
    at = dt.datetime(2026, 1, 1) + dt.timedelta(days=i)
    data = [tuple(r) + (f"f{i}", at) for r in rows]
    df = spark.createDataFrame(data, RAW_ORDERS_SCHEMA)
    if extra:
        df = df.withColumn(extra, F.lit(7))
    df.coalesce(1).write.parquet(path)
    stamp = at.replace(tzinfo=dt.timezone.utc).timestamp()
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def full(spark, root):
    return spark.read.schema(RAW_ORDERS_SCHEMA).option("recursiveFileLookup", "true").parquet(root)


def want_clean(spark, raw):
    tagged = cleaning.tag_rejection_reasons(raw)
    recovered = audit.quality.recover_only(tagged, cleaning.DUPLICATE_REASON, tie_columns=cleaning.TIE_COLUMNS)
    return tagged.filter(F.col("rejection_reasons") == "").unionByName(recovered)


def test_each_file_is_ingested_once_and_rules_see_all_files(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    job = FileQuarantine(spark, root, f"{scratch_dir}/out")
    land(spark, root, 0, FILES[0])
    land(spark, root, 1, FILES[1])
    job.run()
    land(spark, root, 2, FILES[2])
    clean = job.run()
    # A rerun with nothing new changes nothing and repeats no row.
    again = job.run()
    raw = full(spark, root)
    assert bag(clean.collect()) == bag(want_clean(spark, raw).collect()) == bag(again.collect())
    assert versions.committed_versions(spark, f"{scratch_dir}/out/clean") == [0, 1]
    assert job.ingestion().table_rows().count() == sum(len(f) for f in FILES)
    quarantine = job.quarantine()
    assert quarantine.filter(F.col("rejection_reasons") == "").count() == 0
    assert quarantine.count() + clean.filter(F.col("rejection_reasons") == "").count() == raw.count()
    # Order A is on three rows in three files: all quarantined, the newest one recovered.  Two
    # rows share the newest time in different formats; the tie goes to the smaller text.
    a = [r for r in clean.collect() if r.order_id == "A"]
    assert len(a) == 1 and a[0].updated_ts == "1/2/2026 9:00" and a[0].rejection_reasons == "duplicate_order_id"
    failures = {r.rule: r.n for r in job.failures().collect()}
    expected = {r.rule: r.n for r in cleaning.rule_failures(cleaning.validity_flags(raw)).collect()}
    assert failures == expected
    assert list(failures) == [name for name, _ in cleaning.QUARANTINE_FLAGS]


def test_run_after_every_file_equals_a_full_recheck(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    job = FileQuarantine(spark, root, f"{scratch_dir}/out")
    more = [row("F", updated_ts="2026-03-01 00:00:00"), row(None, customer_id="C99999"), row("Z")]
    for i, rows in enumerate(FILES + [more]):
        land(spark, root, i, rows)
        clean = job.run()
        raw = full(spark, root)
        assert bag(clean.collect()) == bag(want_clean(spark, raw).collect())
        tagged = cleaning.tag_rejection_reasons(raw)
        assert bag(job.quarantine().collect()) == bag(tagged.filter(F.col("rejection_reasons") != "").collect())


def test_order_tables_are_stored_with_zstd(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    land(spark, root, 0, FILES[0])
    FileQuarantine(spark, root, f"{scratch_dir}/job").run()
    for table in ("bronze/data/batch=0", "tagged/v=0", "clean/v=0"):
        files = [f for _, _, names in os.walk(f"{scratch_dir}/job/{table}") for f in names if f.endswith(".parquet")]
        assert files and all(".zstd." in f for f in files)
