"""Session set-up and the shared folders jobs write to.

Every job that writes files (text exports, quarantines, tables, streaming
checkpoints) writes below one root folder. On a cluster that root must be
shared storage, so it is taken from ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # AQE merges small shuffle partitions up to this size and splits skewed ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "millrace",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    ``shuffle_partitions`` is the starting number of shuffle partitions: size
    it for the largest shuffle (its bytes / 256 MB, e.g. tens of thousands
    for a 100 TB line table); AQE then merges partitions of smaller shuffles
    and splits skewed ones. Input splits follow
    ``spark.sql.files.maxPartitionBytes`` (128 MB by default).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs: the session's shared checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. If it is unset and the
    session runs in local mode (tests, a laptop), a new folder is made and
    registered as the checkpoint folder. On a cluster without the setting
    this raises, because a machine-local folder would not be seen by the
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="millrace-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """Fixed output folder of one job, so a rerun replaces earlier output."""
    return f"{work_root(spark)}/millrace/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder unique to this run of a job (streaming checkpoints, staging)."""
    return f"{work_root(spark)}/millrace/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the work root and return a scan of the written table.

    This cuts the lineage at a copy that every executor can read, so a lost
    executor never costs a rerun of earlier steps. The scan also knows its
    size in bytes: a join broadcasts it only below Spark's own limit
    (``spark.sql.autoBroadcastJoinThreshold``), and otherwise shuffles two
    plain inputs, whose hot keys adaptive execution can split.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    written.materialised_at = path
    return written


def materialise_by(df: DataFrame, key: str, job: str) -> DataFrame:
    """Like :func:`materialise`, with the rows stored by ``key``.

    A later join on ``key`` finds them in place and shuffles only its other side.
    """
    spark = df.sparkSession
    name = f"{job_database(spark, job)}.{job}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).format("parquet").saveAsTable(name)
    return spark.table(name)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialise` wrote and that no later result reads.

    Searches that write a table in each turn use this, so that only their last ones
    take up space. Other DataFrames are left alone.
    """
    for table in tables:
        path = getattr(table, "materialised_at", None)
        if path:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def job_database(spark: SparkSession, prefix: str) -> str:
    """Create a database of its own for a job, stored under the work root."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = f"{work_root(spark)}/millrace/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def store_database(spark: SparkSession, name: str = "millrace_store") -> str:
    """The database for tables that jobs replace on each rerun.

    With a persistent metastore the database (and its location) already
    exists. With the in-memory catalog it lives as long as the application,
    so its folder is named after the application to avoid meeting files of
    an earlier one.
    """
    app = spark.sparkContext.applicationId
    location = f"{work_root(spark)}/millrace/warehouse/{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
