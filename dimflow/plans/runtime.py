"""Session helpers: the shared checkpoint folder and scratch locations.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh folder under the system temporary directory; on a cluster a
missing setting is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        conf = tempfile.mkdtemp(prefix="dimflow-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that its size is known to the planner.

    ``by`` names a column with few values, each stored in files of its own.
    """
    if by is None:
        return stored_and_counted(df, name)[0]
    path = scratch_dir(df.sparkSession, name)
    df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_and_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like :func:`stored`, with the number of rows, which the writing job counts on the way."""
    path, seen = scratch_dir(df.sparkSession, name), Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["rows"]
