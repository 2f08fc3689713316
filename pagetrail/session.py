"""Session helpers: a tuned local session for tests and tools, and the
shared working folder every job uses for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run
# time: it turns a sort-merge join into a broadcast join only when the
# measured size of one side is under the threshold, and splits skewed
# partitions (hot pages, the crawler client) across several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Page files can be large; a smaller Parquet read batch bounds the
    # memory a task holds for one batch of page content.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pagetrail", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster pass the cluster's master and a shuffle partition count
    sized so that a partition of the largest shuffle fits executor memory.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a
    fresh temporary folder; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="pagetrail-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pagetrail-runs/{job}-{uuid.uuid4().hex[:12]}"
