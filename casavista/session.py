"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "casavista"
#: Session setting that remembers the private folder of a local session.
PRIVATE_ROOT = "spark.casavista.workRoot"
#: Spark's setting for the size of the batches that Python workers get, and the bound that the text operators need.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20


def build_session(master: str = "local[*]", app_name: str = "casavista",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and partition counts at run time;
    the session time zone is pinned so that dates never shift.  Checkpoint
    files of small intermediate results are removed once no plan uses them.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers get about 2 MB of rows at a time, unless the session sets a bound of its own.

    By default a batch holds 10,000 rows however long their texts are, and the
    executor and its workers each keep whole batches in memory.  The setting stays,
    because a DataFrame is evaluated after the function that builds it has returned.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(MAX_BATCH_BYTES))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and files the jobs write.

    It lives under the cluster's ``spark.checkpoint.dir`` so that every
    executor sees it and it survives the loss of any machine.  Only a
    local-mode session without that setting gets a fresh private folder,
    remembered in the session; a cluster without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(PRIVATE_ROOT, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="casavista-")
        spark.conf.set(PRIVATE_ROOT, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/") + "/" + WORK_SUBDIR


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
