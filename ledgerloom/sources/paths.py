"""File-system checks through Hadoop, so they hold on any file system Spark reads.

Tables, logs and checkpoints may live on a shared cluster file system
(``hdfs://``, ``s3a://``, ``abfss://`` ...).  Existence and folder tests go
through the Hadoop ``FileSystem`` of the given session, the same one
Spark's readers and writers use; a plain local path works the same way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (file or folder) exists."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
