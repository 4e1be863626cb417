"""Session settings the jobs rely on, and where they keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: ANSI casts (bad text fails instead of becoming
# NULL), UTC for timestamps, and the full Java charset list for CP866 feeds.
REQUIRED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
}

# Shared folder under which jobs keep warehouses and lineage cuts, taken
# from the cluster's checkpoint directory.
CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.kassa.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate files that the driver and all executors share.

    Read from ``spark.checkpoint.dir``, or from the context's checkpoint folder.
    Where neither is set, a local session gets a fresh local folder; a cluster
    has none that all its machines see, so it must name one.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not current:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_DIR} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="kassa-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current


def new_warehouse_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh warehouse folder for one job run.

    Under ``spark.kassa.warehouse.dir`` when set, else under the shared
    checkpoint folder.
    """
    base = spark.conf.get(WAREHOUSE_DIR, None) or f"{shared_dir(spark).rstrip('/')}/warehouses"
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def new_namespace(label: str = "kassa") -> str:
    """A catalog namespace unique to one job run."""
    return f"{label}_{uuid.uuid4().hex[:8]}"
