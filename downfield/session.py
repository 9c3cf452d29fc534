"""Session helpers: the shared working folder and a sensible local builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and staged tables live below it. On a
    cluster the setting must name shared storage. Only a local session that
    leaves it unset gets a fresh private folder, registered as the session's
    checkpoint directory so later calls agree.
    """
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            # DataFrame.checkpoint() writes to the context's folder: keep them the same.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="downfield-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Settings the jobs rely on, applied to the caller's session. The play table
# has a wide typed projection over a ranked snapshot; Catalyst's constraint
# propagation grows exponentially on such plans and stalls planning, so it is
# turned off (filters are still pushed down by the other optimizer rules).
JOB_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for tables of dozens of columns. The JVM does not compile very long methods
# well, so plans over such rows run as several short ones instead of one. Rows that
# arrive nearly in order of their partition are written without sorting them.
WIDE_TABLE_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "1500",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def prepare(spark: SparkSession, wide_tables: bool = False) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` and the shared checkpoint folder; return ``spark``.

    ``wide_tables`` adds :data:`WIDE_TABLE_SETTINGS`.
    """
    for key, value in (JOB_SETTINGS | (WIDE_TABLE_SETTINGS if wide_tables else {})).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/downfield/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("downfield")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )
