"""Session helpers: a local session for tests and tools, and the shared
work folder that jobs write intermediate tables, models and exports to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"

# Folders made for local-mode applications that name none, by application id.
_local_dirs: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with adaptive execution on and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("churnkit")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("CHURNKIT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and model bundles.

    On a cluster this is the folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh temporary folder, which every later job of the same
    application shares.
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if not conf:
        conf = spark.sparkContext.getConf().get(WORK_DIR_CONF, None)
    if not conf:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_CONF} to a shared folder; a cluster job cannot use a machine-local one"
            )
        app = spark.sparkContext.applicationId
        if app not in _local_dirs:
            _local_dirs[app] = tempfile.mkdtemp(prefix="churnkit-")
        conf = _local_dirs[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(conf, "checkpoints"))
    return conf


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(work_dir(spark), *parts)


def path_key(text: str) -> str:
    """A folder name for an arbitrary text: readable prefix plus a hash against collisions."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", text)[:60]
    return f"{safe}-{hashlib.sha1(text.encode('utf-8')).hexdigest()[:10]}"


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Where a job over the tables in ``root`` writes: keyed by the source folder,
    so jobs over different table folders never mix their outputs."""
    return work_path(spark, "out", path_key(root), *parts)
