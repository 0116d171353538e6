"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "adreach"


def build_session(
    master: str | None = None, app_name: str = "adreach", shuffle_partitions: int | None = None, driver_memory: str = "16g"
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume.

    Adaptive execution stays on so shuffle partitions coalesce and skewed joins
    split at run time; the session time zone is UTC so rendered timestamps agree
    across machines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without the
    setting gets a fresh folder of its own (tests and laptops); a cluster without
    it is an error, since a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    local = tempfile.mkdtemp(prefix="adreach-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A path under the shared folder for a job's output; unique per call by default."""
    base = f"{shared_dir(spark)}/{WORK_SUBDIR}/{name}"
    return f"{base}/{uuid.uuid4().hex}" if unique else base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
