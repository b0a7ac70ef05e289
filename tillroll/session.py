"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on and a UTC clock.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so that
    a shuffle partition holds roughly 128-256 MB; adaptive execution then
    coalesces small partitions and splits skewed join partitions at runtime.
    ``checkpoint_dir`` (shared storage) becomes ``spark.checkpoint.dir``, a
    setting that can only be given when the session starts.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Streaming de-duplication keeps every line_id seen: keep that state on disk.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every job that materialises intermediate tables writes below it, so that
    work survives the loss of an executor. On a cluster the setting must name
    shared storage; only a local-mode session without it gets a fresh folder
    of its own, registered as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    folder = (spark.conf.get("spark.checkpoint.dir", None)
              or sc.getConf().get("spark.checkpoint.dir", None)
              or sc.getCheckpointDir())
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        folder = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path below the shared folder for one run of a job; writing creates it."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
