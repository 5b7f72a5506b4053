"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written against: ANSI semantics,
# UTC timestamps, adaptive execution (partition coalescing, skew splitting,
# runtime broadcast conversion, which is Spark's own checked size bound).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "scriptorium", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints and state.

    Read from the context's checkpoint dir or ``spark.checkpoint.dir``.
    When neither is set, a local session uses a ``_checkpoints`` folder under
    its SQL warehouse.  On a cluster the warehouse may lie on the driver's own
    disk, so there the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where several branches of a plan read an intermediate that is
    costly to recompute (a Python parser, an iteration's state): each
    branch then reads the columns it needs of the stored rows, and a lost
    executor re-reads them instead of recomputing the lineage.
    """
    path = scratch_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
