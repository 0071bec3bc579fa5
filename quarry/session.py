"""Session helpers: a tuned local session for development and a shared work folder.

Jobs never invent machine-local folders on a cluster. Anything written for
lineage cuts, stream checkpoints or staged tables goes under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh temporary folder, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC calendar days, adaptive
# execution (partition coalescing and skew-join splitting), no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Create or return a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when allowed.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context). When neither is set and the session runs in local mode, a
    new temporary folder is made and registered; on a cluster that case is an
    error, because a driver-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs")
        root = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a per-application subfolder; keep our own files beside it.
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system that Spark uses for ``path``; one without a scheme is on the default file system."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/quarry-{label}-{uuid.uuid4().hex[:12]}"
    file_system(spark, path).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(path))
    return path
