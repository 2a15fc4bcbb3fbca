"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "barwise.work.dir"
#: For :func:`stream_settings`: state on the executors' disks, of which a batch saves only its changes.
ROCKSDB = {
    "stateStore__providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "stateStore__rocksdb__changelogCheckpointing__enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "barwise") -> SparkSession:
    """A single-machine session with the settings the library expects.

    Exchange time is zone-less, so the session zone is pinned to UTC; the web
    UI is off.  Adaptive execution re-plans joins and coalesces partitions at
    run time.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    Uses ``barwise.work.dir`` when set, else the session's checkpoint folder
    (``spark.checkpoint.dir``).  Only a local-mode session with neither set
    gets a fresh folder of its own, which is then registered as the checkpoint
    folder so later calls agree.
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or barwise.work.dir) to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="barwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def stream_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Settings for the streams with state that start in the block, which keep them; the session gets its own back.

    Keywords are names below ``spark.sql.streaming``, with ``__`` for a dot.  A
    stream's state has a store for each shuffle partition, fixed at its first start,
    and every batch opens and commits them all.  So there is one for each core
    (``spark.default.parallelism``), not as many as a large batch job would need.
    """
    partitions = "spark.sql.shuffle.partitions"
    cores = max(8, spark.sparkContext.defaultParallelism)
    values = {f"spark.sql.streaming.{k.replace('__', '.')}": v for k, v in settings.items()}
    values[partitions] = str(min(cores, int(spark.conf.get(partitions))))
    usual = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in usual.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI (for local file checks only)."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    return uri



def materialize(df, job: str):
    """Write ``df`` once as Parquet under a new run folder and return it read back.

    Used where a plan forks on the same input (for example clean bars feeding
    both the session pipeline and the prior-day context): the input is
    computed once, and the lineage is cut at a file every executor can read.
    """
    path = f"{run_dir(df.sparkSession, job)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
