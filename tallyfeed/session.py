"""Session construction and the shared work folder.

Jobs that cut lineage or keep streaming checkpoints need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; only
when that setting is absent (a laptop, a test) do we create one of our own.

Intermediate tables that jobs write there are removed when the work they serve
ends: at the end of a :func:`work_files` block, or else when the process ends.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # min/max/count of a plain column are answered from Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(app_name: str = "tallyfeed", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder already registered with the
    context).  When neither is set, a local-mode session gets a fresh local
    folder; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tallyfeed-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


# Folders of intermediate tables that this process wrote, each with its file system.
_until_exit: list[tuple] = []
_block: ContextVar[list[tuple] | None] = ContextVar("work_files", default=None)


def located(spark: SparkSession, path: str) -> tuple:
    """A folder and its file system, for :func:`remove_folders`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def remove_folders(folders: list[tuple]) -> None:
    """Remove folders that this process made, and empty the list."""
    while folders:
        files, folder = folders.pop()
        try:
            files.delete(folder, True)
        except (Py4JError, OSError):
            # The session's JVM is gone; its folder stays for whoever empties the checkpoint root.
            return


atexit.register(remove_folders, _until_exit)


@contextmanager
def work_files() -> Iterator[None]:
    """Remove the intermediate tables written inside the block once it ends.

    Results must be written or collected before that, since they may still read them.
    """
    made: list[tuple] = []
    outer = _block.set(made)
    try:
        yield
    finally:
        _block.reset(outer)
        remove_folders(made)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, so that later steps start from files."""
    spark = df.sparkSession
    root = new_work_dir(spark, label)
    made = _block.get()
    (_until_exit if made is None else made).append(located(spark, root))
    df.write.parquet(f"{root}/table")
    return spark.read.schema(df.schema).parquet(f"{root}/table")
