"""Session-level helpers: the shared scratch folder and lineage cuts.

Intermediate tables go under the folder the cluster names in
spark.checkpoint.dir, which every executor can reach. When the session has
none, a new folder on its default file system is set as that directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new folder of the default file system only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    home = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration()).getHomeDirectory().toString()
    sc.setCheckpointDir(f"{home}/.ledgerloom/{uuid.uuid4().hex[:12]}")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute df once into a Parquet table under the shared checkpoint folder
    and read it back, cutting its lineage.

    One write job (DataFrame.checkpoint would compute its input twice unless
    cached); the table is column-pruned on read, and its file sizes let
    adaptive execution pick broadcast joins for small results. It is written
    with zstd, as row numbers and repeated texts take a third less room than
    with Spark's default. A lost executor re-reads the files instead of
    recomputing the inputs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # without a schema, a job reads it from the files
