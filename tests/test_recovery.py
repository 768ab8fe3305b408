"""Jobs that die between two commits, late files, odd time zones and very long fields."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import compare
from ledgerloom.plans import builds
from ledgerloom.sources import landing, versions
from ledgerloom.sources.documents import documents
from ledgerloom.streaming.change_feed import ChangeFeedSync
from ledgerloom.streaming.file_quarantine import FileQuarantine
from test_file_quarantine import FILES, land


def bag(df):
    return compare.bag(df.collect())


class Crash(Exception):
    pass


@pytest.fixture()
def dying(monkeypatch):
    """Runs a job that dies at its n-th commit; returns whether it came so far."""
    commit = versions.commit_new_version

    def run(job, n):
        calls = []

        def counted(*args, **kwargs):
            calls.append(1)
            if len(calls) == n:
                raise Crash
            return commit(*args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(versions, "commit_new_version", counted)
            try:
                job()
            except Exception:
                assert len(calls) == n
                return True
        return False

    return run


def test_quarantine_survives_a_crash_before_each_commit(spark, scratch_dir, dying):
    landed = f"{scratch_dir}/landed"
    land(spark, landed, 0, FILES[0])
    job = FileQuarantine(spark, landed, f"{scratch_dir}/job")
    at = 1
    while dying(job.run, at):
        at += 1
    land(spark, landed, 1, FILES[1])
    at = 1
    while dying(job.run, at):
        at += 1
    whole = FileQuarantine(spark, landed, f"{scratch_dir}/whole")
    whole.run()
    assert at == 5
    for name in ("clean", "quarantine", "failures"):
        assert bag(getattr(job, name)()) == bag(getattr(whole, name)()), name


def test_sql_track_survives_crashes_and_files_of_one_time(spark, small_dir, scratch_dir, dying):
    raw = spark.read.parquet(f"{small_dir}/raw_orders.parquet").withColumn(
        "landed_at", F.lit("2026-05-01 00:00:00").cast("timestamp_ntz"))
    dims = [spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ["stores", "products", "customers"]]
    early = raw.filter(F.crc32("source_file") % 2 == 0)
    track = builds.SqlTrack(spark, f"{scratch_dir}/track")
    assert dying(lambda: track.run(early, *dims), 3)
    track.run(early, *dims)
    for at in (2, 4, 8):
        assert dying(lambda: track.run(raw, *dims), at)
    track.run(raw, *dims)
    whole = builds.SqlTrack(spark, f"{scratch_dir}/whole")
    whole.run(raw, *dims)
    for name in [*builds.TRACK_REPORTS, "clean"]:
        assert bag(track.read(name)) == bag(whole.read(name)), name


def test_change_feed_survives_a_crash_before_each_commit(spark, odd_dir, scratch_dir, dying):
    tracked = spark.read.parquet(f"{odd_dir}/orders_tracked.parquet")
    feed = f"{scratch_dir}/feed"
    spark.read.parquet(f"{odd_dir}/order_changes.parquet").write.parquet(f"{feed}/part=1")
    jobs = [ChangeFeedSync(spark, feed, f"{scratch_dir}/{n}") for n in ("whole", "first", "second")]
    for job in jobs:
        job.seed(tracked)
    jobs[0].run()
    for at, job in enumerate(jobs[1:], 1):
        assert dying(job.run, at)
        job.run()
        assert bag(job.tracked().drop("last_synced")) == bag(jobs[0].tracked().drop("last_synced"))


def test_file_with_an_old_time_is_read(spark, scratch_dir):
    landed = f"{scratch_dir}/landed"
    land(spark, landed, 40, FILES[0])
    job = FileQuarantine(spark, landed, f"{scratch_dir}/job")
    job.run()
    land(spark, landed, 1, FILES[1])
    job.run()
    assert job.ingestion().table_rows().count() == len(FILES[0]) + len(FILES[1])


def test_long_quoted_field(spark):
    # A made-up field of 100,000 characters with doubled quotes and commas.
    inner = 'a "b", ' * 14_300
    quoted = '"' + inner.replace('"', '""') + '"'
    got = spark.createDataFrame([(f"x,{quoted},,\"\",y",)], "line string").select(
        landing.split_fields(F.col("line")).alias("f")).first().f
    assert got == ["x", inner, None, "", "y"]


def test_json_file_with_a_repeated_key_keeps_its_documents(spark):
    files = spark.createDataFrame([("f", '[{"a": 1, "a": 2}, {"b": 3}]')], "file_name string, body string").withColumn(
        "loaded_at", F.lit(None).cast("timestamp_ntz"))
    assert documents(files).count() == 2


PROBE = """
import datetime as dt, sys
from pyspark.sql import SparkSession, functions as F
from ledgerloom.plans import audit, changes
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
tables = sys.argv[1]
n = changes.pending_changes(spark, tables, dt.datetime(2026, 12, 24)).first().n
run = audit.rejected_records(spark, tables).agg(F.max("processed_at").cast("string")).first()[0]
off = abs(dt.datetime.fromisoformat(run) - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
print("FOUND", n, off < dt.timedelta(minutes=10))
"""


def test_results_do_not_depend_on_the_drivers_time_zone(small_dir):
    root = str(Path(__file__).resolve().parents[1])
    found = set()
    for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
        out = subprocess.run([sys.executable, "-c", PROBE, small_dir], env=env, capture_output=True, text=True, check=True)
        found.add(out.stdout.split("FOUND")[1].strip())
    assert len(found) == 1 and found.pop().endswith("True")
