"""Session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins at run
# time (a small side measured after its shuffle becomes a broadcast, a skewed
# partition is split), and all times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "shoplake",
                  extra: dict | None = None) -> SparkSession:
    """A single-machine session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a single machine with no setting, a fresh local folder serves, since
    driver and executors share the disk.  On a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            folder = current.rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="shoplake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df, purpose: str):
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later plans read only the columns they use and never repeat the work behind
    them, also after the loss of an executor.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
