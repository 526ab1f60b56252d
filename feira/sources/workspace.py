"""Shared working folders for intermediate results.

Intermediate tables (checkpoints, materialised ranks) go under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach. The
setting is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Codec of stored tables. Ids are most of their bytes, and Zstandard packs such text in about half the space of the default.
CODEC = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feira/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a wide table once as Parquet under the shared checkpoint folder and read it back.

    Unlike `freeze`, later jobs read only the columns that they use, and aggregate before
    they shuffle, however the rows were dealt when they were written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows on a retry, e.g.
    positions derived from a sort, so a lost executor cannot make two stages
    disagree.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
