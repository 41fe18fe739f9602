"""Spark session defaults and the shared work folder.

Intermediate tables that several jobs reuse are written under the cluster's
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local path,
so a lost executor only costs a recomputation of the tasks it held.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    UTC session time zone (dates carry no zone), adaptive execution with skew
    handling, Arrow transfer for the vectorised helpers and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also registers it with the SparkContext so ``DataFrame.checkpoint`` works.
    A local-mode session without the setting gets a fresh temporary folder; a
    cluster session without it raises, since a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        # SparkContext stores its own uniquely named sub-folder.
        root = current.rsplit("/", 1)[0]
    if not root and sc.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="marketlens-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so later jobs over the same rows neither recompute the
    upstream joins nor depend on cached blocks of a lost executor, and the read
    keeps column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def files_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of the file at ``path``, or of those directly in the folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((st.getPath().getName(), st.getLen(), st.getModificationTime())
                        for st in fs.listStatus(hpath)))
