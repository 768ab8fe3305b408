"""Session settings and the shared work folder.

Jobs that write tables (bronze/silver/gold layers, run logs, stream
checkpoints) put them under the folder named by ``spark.checkpoint.dir``:
on a cluster that is a shared file system every executor can reach.  Only
when a session has no such folder (a local test session) does the library
create one of its own.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Every timestamp rule of the retail data is stated in UTC wall-clock time.
SESSION_TIME_ZONE = "UTC"

#: Stored order rows take about 17 times their size when a task sorts them.
MOST_SPLIT_BYTES = 16 << 20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def pin_settings(spark: SparkSession) -> None:
    """Pin what the retail jobs rely on: times in UTC, and input splits that a task can sort in little memory."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_SPLIT_SETTING))
    if split > MOST_SPLIT_BYTES:
        spark.conf.set(_SPLIT_SETTING, MOST_SPLIT_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{checkpoint_root(spark)}/ledgerloom/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
    local = _local_path(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def run_clock() -> _dt.datetime:
    """The run time stamped on audit rows, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)


def as_utc(time: _dt.datetime) -> _dt.datetime:
    """A wall-clock time as UTC; Spark would read a time without a zone in the driver's own."""
    return time if time.tzinfo else time.replace(tzinfo=_dt.timezone.utc)
