"""Session helpers: building a session for command-line runs and locating
the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.telcomart.warehouse.dir"

log = logging.getLogger("telcomart")


def build_session(app_name: str = "telcomart", master: str | None = None) -> SparkSession:
    """A session with the settings this workload relies on.

    AQE re-plans joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed join partitions. Cluster size settings
    (shuffle partitions, executor memory) come from the submitter.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Checkpoints cut lineage for numbering and publishing; remove their
        # files once the checkpointed data is no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming totals keep one state row per subscriber-week: RocksDB
        # keeps that state off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh local folder is set; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="telcomart-checkpoint-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the stored tables.

    ``spark.telcomart.warehouse.dir`` when set, else a ``telcomart`` folder
    under the session's ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if not _is_local(spark) and base.startswith("file:"):
            log.warning(
                "spark.sql.warehouse.dir is %s, a path on each machine's own disk unless it is a "
                "shared mount; set %s to shared storage",
                base,
                WAREHOUSE_CONF,
            )
        root = base.rstrip("/") + "/telcomart"
    return root.rstrip("/")


#: Raised by hand when stored state or streaming progress changes shape, so
#: that new code starts afresh instead of reading state it does not know.
STATE_VERSION = 5


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over given inputs.

    The same job over the same inputs, with the same state version,
    always gets the same folder, so a rerun replaces its earlier output and a
    restarted stream finds its saved progress; different inputs never share
    progress.
    """
    key = "\0".join(os.path.abspath(i) if "://" not in i else i for i in inputs)
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{job}/{digest}-v{STATE_VERSION}"
