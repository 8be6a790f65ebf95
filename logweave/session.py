"""Session settings and shared scratch locations.

Every job calls :func:`configure` first.  It only touches runtime SQL settings,
so it is safe on a session that somebody else created and owns.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Runtime settings the jobs rely on:
# - UTC session time zone, so dates, hours and text renderings of instants are UTC;
# - duplicate JSON keys keep the last value instead of voiding the document;
# - Parquet timestamps as INT64 micros, which carry min/max statistics for pruning;
# - adaptive execution, with skew splitting for joins on hot keys;
# - a partial per-group limit below the shuffle for top-k windows up to one full
#   page plus the look-ahead row.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1001",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local session without one gets a fresh private folder, which is also set as
    the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return conf_root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="logweave-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package() -> None:
    """Let Python tasks run this package's functions without installing it on
    executors: functions of the package are pickled by value."""
    import logweave

    cloudpickle.register_pickle_by_value(logweave)
