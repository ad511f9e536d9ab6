"""Where jobs keep checkpoints and outputs.

Operators never create or stop a session.  Lineage is cut with reliable checkpoints in the shared folder
named by ``spark.checkpoint.dir``; job outputs default to a folder beside it unless
``spark.railbands.output.dir`` names another one.  Both must be on storage that every executor sees.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.railbands.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    The setting is read first, then a folder already given to ``SparkContext.setCheckpointDir``.  On a
    cluster one of them is required.  A local session (one machine, so a local folder is seen by every
    executor) without either gets a fresh temporary folder as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="railbands-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/railbands-output"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of a job; nothing else writes there."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
