"""Session settings the jobs are tuned for, and access to the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC days, adaptive execution (runtime broadcast of small join sides,
# partition coalescing and skew-join splitting), and Arrow for the few Pandas UDF steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "larder", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables and stream checkpoints that all executors share.

    A cluster names it in ``spark.checkpoint.dir`` (or with ``setCheckpointDir``). A session in local mode
    may leave it unset and gets a private folder; on a cluster that is an error, as executors could
    not read each other's files.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if context.applicationId not in _private:
        _private[context.applicationId] = tempfile.mkdtemp(prefix="larder-")
    return _private[context.applicationId]


_private: dict[str, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan once (a reliable checkpoint of
    an uncached plan computes it twice: once to count, once to write). The table survives the loss
    of any executor. Returns the re-read DataFrame; ``release`` removes the table when a later
    step no longer needs it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    _written[id(out)] = path
    return out


def release(df: DataFrame) -> None:
    """Remove a table written by ``materialize`` in this run (nothing else is ever removed)."""
    path = _written.pop(id(df), None)
    if path is None:
        return
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


_written: dict[int, str] = {}


def release_all(spark: SparkSession) -> None:
    """Remove every table ``materialize`` wrote in this run. Call it once the results that depend on
    them have been written; DataFrames read from those tables cannot be used afterwards."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, path in list(_written.items()):
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
        _written.pop(key, None)


def session(app: str = "larder") -> SparkSession:
    """The active session, or a new one with the recommended settings; the master and resources
    come from ``spark-submit`` or the cluster defaults."""
    builder = SparkSession.builder.appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
