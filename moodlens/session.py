"""Session helpers: building a session and finding the shared working folder.

Jobs that write intermediate tables, model outputs or streaming checkpoints put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage (HDFS, an object store); the jobs never
fall back to a machine-local folder there. Only a local-mode session without
the setting gets a private temporary folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "moodlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed partitions split at run time; the session time zone is UTC so that
    timestamps print the way the jobs compute days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of this session.

    When it is unset on a local-mode session, a fresh temporary folder is
    created and registered as the checkpoint folder. On any other master an
    unset value is an error, since a machine-local folder is not visible to
    the executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage")
    current = sc.getCheckpointDir()
    if not current:
        configured = configured or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir() or configured
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage visible to all executors")
    local = tempfile.mkdtemp(prefix="moodlens-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
