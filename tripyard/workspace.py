"""Where jobs keep intermediate and published data.

Jobs that write (result tables, processed zones, streaming checkpoints) take
explicit paths. When a caller wants a fresh private area instead, it comes from
the session: a new subfolder of the shared folder named by
`spark.checkpoint.dir`, which a cluster points at durable shared storage. Only a
session that runs on one machine may leave it unset; it then gets a temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Where none is set, a session with a local master gets a temporary one; on a cluster,
    whose machines would each write to their own disk, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure that DataFrame.checkpoint() has a shared folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tripyard/{label}-{uuid.uuid4().hex[:12]}"
