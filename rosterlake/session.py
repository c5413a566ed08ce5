"""Session construction and session-derived locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting) and
# Arrow for the pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rosterlake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def conf_get(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        return default
    return default if value in (None, "") else value


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Where jobs write their tables.

    Order: an explicit argument, the ``rosterlake.output.dir`` setting, then
    the session's warehouse directory (shared storage on a cluster).
    """
    if explicit:
        return explicit.rstrip("/")
    configured = conf_get(spark, "rosterlake.output.dir")
    if configured:
        return configured.rstrip("/")
    return conf_get(spark, "spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    configured = conf_get(spark, "spark.checkpoint.dir")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def ensure_workers_import(spark: SparkSession) -> None:
    """Make this package importable by Python workers in local mode.

    Pandas-backed operators send functions of this package to Python
    workers.  On a cluster the package is installed on every executor; in
    local mode it is zipped once per session and shipped with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_rosterlake_shipped", False):
        return
    import os
    import shutil
    import tempfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    scratch = tempfile.mkdtemp(prefix="rosterlake-")
    archive = shutil.make_archive(os.path.join(scratch, "rosterlake"), "zip", os.path.dirname(package_dir), "rosterlake")
    sc.addPyFile(archive)
    sc._rosterlake_shipped = True
