"""Where jobs keep the tables they write: below the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, S3, ...), so
every table written here survives the loss of an executor and cuts lineage.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives the session, or else
    the session's own checkpoint folder; raises if there is neither."""
    root = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A folder below ``<checkpoint dir>/playrec`` for the named job and table."""
    return posixpath.join(checkpoint_root(spark), "playrec", *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """A table is complete once Spark has committed it (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, posixpath.join(table_path, "_SUCCESS"))


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest that changes when a table below ``data_dir`` does: of each table's name,
    size, number of files and time of change."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = []
    for status in fs.listStatus(folder):
        held = fs.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), held.getLength(), held.getFileCount(),
                       status.getModificationTime()))
    return hashlib.sha1(repr([data_dir, *sorted(tables)]).encode("utf-8")).hexdigest()[:16]


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A resumable job's folder for one state of its input: a later session finds it again,
    and a run over other or changed tables never sees it. ``parts`` name the job and the
    parameters that its tables depend on."""
    return work_path(spark, "runs", input_state(spark, data_dir), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A folder of its own for a table that a job returns, so that no later call of any job
    replaces what a caller still holds."""
    return work_path(spark, "tables", *parts, uuid.uuid4().hex)


def saved_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The lasting place of a job's output for one data folder: every run replaces what the
    last one saved there, and later sessions find it by the same arguments."""
    folder = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "saved", folder, *parts)


def written(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that steps which need it several times don't
    compute it again."""
    path = fresh_path(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
