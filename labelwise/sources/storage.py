"""Locations for intermediate and output tables.

Jobs that must write (logs, reports, prepared splits, streaming sinks) write
below the shared folder the cluster names in ``spark.checkpoint.dir``, so that
every executor and a restarted driver see the same files.  Each run takes a
fresh sub-folder and never deletes anything it did not create.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"
_VERSION = "version-"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    temporary folder, since all its tasks share one machine; on a cluster the
    setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="labelwise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{checkpoint_root(spark)}/labelwise/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for output that its reader must be able to find: its place is logged."""
    path = scratch_path(spark, name)
    log.info("%s is written to %s", name, path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def require_path(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing input: {path}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder, sorted."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder below ``path`` for data that replaces what readers find there.

    Nothing is deleted: readers take the newest version that was written to its
    end, so a failed run leaves the one before it in place.
    """
    numbers = [int(name.split("-")[1]) for name in list_files(spark, path) if name.startswith(_VERSION)]
    return f"{path}/{_VERSION}{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, path: str) -> str:
    """Where the data at ``path`` lies now: its newest complete version, or ``path`` itself if it has none."""
    for name in reversed(list_files(spark, path)):
        if name.startswith(_VERSION) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return path


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker."""
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
