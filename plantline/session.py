"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects.  UTC keeps timestamp parsing and the
# timestamp-without-zone conversions free of daylight-saving gaps; adaptive
# execution re-plans joins from runtime sizes (broadcasting a side only once
# its measured size is under the threshold) and splits skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "plantline", master: str | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-changeable settings to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        if k == "spark.ui.enabled":
            continue
        spark.conf.set(k, v)
    return spark


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable by the Python workers of this session.

    Python tasks (``mapInPandas``) import their functions' modules on the
    executors.  An installed package is already there; a package used from a
    source checkout is zipped once and added with ``addPyFile``, Spark's way
    of distributing code to every executor.
    """
    import os
    import sysconfig
    import tempfile
    import zipfile

    root = os.path.dirname(os.path.abspath(package.__file__))
    installed = root.startswith(sysconfig.get_paths()["purelib"]) or root.startswith(sysconfig.get_paths()["platlib"])
    key = (spark.sparkContext.applicationId, root)
    if installed or key in _SHIPPED:
        return
    name = os.path.basename(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="plantline-code-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join(name, os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
