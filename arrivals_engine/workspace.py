"""Where jobs put the files they write.

Jobs that stage data, keep streaming checkpoints or hold catalog tables write
below a folder on shared storage.  The folder comes from the session's
``spark.checkpoint.dir`` (on a cluster it names a shared file system), so no
job ever writes to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Version of the folder layout below the shared folder; a change of layout or
# output format takes a new version, so reruns never pick up older outputs.
LAYOUT_VERSION = "v2"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (the setting, or the folder set
    on the SparkContext); raises when none is set."""
    base = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder on shared storage; "
            "jobs stage their output there."
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one input location.

    Reruns over the same input reuse the folder (so reruns are idempotent), and
    different inputs never share one.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/arrivals_engine/{LAYOUT_VERSION}/{job}/{tag}"


def table_path(source_dir: str, table: str) -> str:
    """Path of one delivered Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def source_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files below ``paths``.

    It changes with every new delivery; the files themselves are not opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.sum(marks)).first()[0])


def checkpointed(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    Cuts lineage with a reliable checkpoint (it survives lost executors).  A
    folder named only by the ``spark.checkpoint.dir`` setting is handed to the
    SparkContext first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
