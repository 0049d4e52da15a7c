"""Spark session settings and shared storage locations.

The defaults favour large clusters: adaptive execution re-plans joins and
shuffle sizes at run time, splits skewed join partitions, and session time
is pinned to UTC so dates never shift.  ``shared_dir`` hands out folders
under the cluster's checkpoint directory, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`.  Each can be overridden.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what adaptive execution has measured small after a shuffle; file
    # sizes on disk are no bound on rows in memory, so the planner's estimate is not used.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "kontor",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``master`` is left to ``spark-submit`` when not given.  Settings in
    ``conf`` win over the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder
    is set, since a local run has one machine anyway.  On a cluster the
    setting must come from the deployment: a machine-local folder would be
    invisible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="kontor-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


#: Lists that note the folders given out by :func:`shared_dir`; see :func:`noted_folders`.
_notes: list[list[str]] = []


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    The folder is not created here; Spark writers create it.  Each call
    gives a different path, so concurrent jobs never collide.
    """
    folder = f"{checkpoint_root(spark)}/kontor/{purpose}-{uuid.uuid4().hex[:12]}"
    for note in _notes:
        note.append(folder)
    return folder


@contextmanager
def noted_folders() -> Iterator[list[str]]:
    """The shared folders that are given out meanwhile, so that their user can remove them."""
    note: list[str] = []
    _notes.append(note)
    try:
        yield note
    finally:
        _notes[:] = [other for other in _notes if other is not note]


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared checkpoint root that always belongs to ``source``."""
    return f"{checkpoint_root(spark)}/kontor/{purpose}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
