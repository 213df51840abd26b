"""Spark session settings and the shared working folder.

Jobs that materialize intermediate tables (staged batches, seeded fact
copies, streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster this must be shared storage; the
library never picks a machine-local folder there.  Only a local-mode
session without the setting (a test or a laptop run) gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for the date/time arithmetic of the
# fact's stamps, adaptive execution for skew and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "gmvkit", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session.  When nothing is set and the session runs in
    local mode, a fresh temporary folder is registered; on a cluster a
    missing setting is an error, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="gmvkit-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder for "
        "staged tables and checkpoints")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/gmvkit/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python on executors (grouped-map and stateful pandas
    functions) need the package there.  On a cluster it is usually
    shipped with ``--py-files``; otherwise a zip of the package is built
    on the driver and added with ``addPyFile``, which copies it to every
    executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="gmvkit-package-")
    archive = shutil.make_archive(os.path.join(target, "gmvkit"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="gmvkit")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
