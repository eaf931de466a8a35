"""Shared storage for intermediate tables and checkpoints.

Jobs that write tables (lakes, snapshots, streaming state) put them under the
shared folder the cluster names in ``spark.checkpoint.dir``, never under a
machine-local temporary folder. Only a local session, as in tests, may leave the
setting out: it gets a private folder. On a cluster its absence is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if not root:
        if not re.fullmatch(r"local(\[[^,\]]+(,\s*\d+)?\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="railstats-")
        spark.conf.set(_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/railstats/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the jobs that run inside the block only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used before a result overwrites the files it was computed from, and to
    keep iterative plans short. The checkpoint survives executor loss.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
