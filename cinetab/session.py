"""Session settings and the shared work folder.

``build_session`` sets what every job here relies on: adaptive execution
(runtime join selection, skew-partition splitting, partition coalescing),
UTC session time and ANSI SQL. On a cluster, pass the master and sizing
through ``spark-submit`` and leave the rest to this function.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Saved rounds of iterative jobs go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (newest rating per title) lives in RocksDB on local
    # disk with its changes checkpointed, not in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "cinetab", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings above; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress and outputs there, so a lost executor never loses state that
    lived only on its local disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


_open_work: list[list[str]] = []


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    for made in _open_work[-1:]:
        made.append(path)
    return path


@contextmanager
def work_removed_after(spark: SparkSession) -> Iterator[None]:
    """Removes the work folders that jobs make within the block when it ends.

    DataFrames read their work folders when they are evaluated, so results
    must be written or collected inside.
    """
    _open_work.append([])
    try:
        yield
    finally:
        for path in _open_work.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def computed_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint root and read back,
    for results that a job uses more than once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
