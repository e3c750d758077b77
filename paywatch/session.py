"""Session settings and the shared work folder used by jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Runtime settings every job applies to the session it is given: UTC wall-clock
# semantics for the wire format; adaptive execution, so a join switches to
# broadcast only when a side is measured small at run time; and skew splitting
# of hot keys (the large payee account, the busiest client), forced even where
# the split costs an extra shuffle for a later aggregation on the same key,
# because that aggregation pre-aggregates the hot key map-side anyway.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings for sessions this package creates itself.
SESSION_DEFAULTS = {
    **JOB_SETTINGS,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paywatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the job settings: the UTC zone (wire timestamps carry no zone and are
    read as UTC) and adaptive skew handling."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be reachable from every executor
    and survive executor loss). Only a local-mode session without the setting
    gets a private folder of its own.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and sc is not None:
            # Named in the configuration but not yet registered with the context.
            sc.setCheckpointDir(root)
    if root:
        return root.rstrip("/")
    master = (sc.master if sc is not None else "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running streaming or materialising jobs")
    # Local mode only: a private folder, registered with the context (the
    # setting itself cannot change once the session runs).
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paywatch-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


# A batch sent to a Python worker holds at most about this much, whatever the length of its texts.
BATCH_BYTES = 16 << 20

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers, as ``--py-files`` does.

    Needed only by jobs that run Python on executors (pandas UDFs); harmless
    when the package is already installed on the cluster. Also bounds the batches
    that workers receive, by size and not only by rows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions ship code through their own artifact mechanism.
        return
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="paywatch-pyfiles-"), "paywatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
