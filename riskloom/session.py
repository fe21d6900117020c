"""Session helpers: the shared working folder and a session for command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings
import zipfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh folder is made and set
    as the checkpoint folder, so lineage cuts and job outputs still work. On a
    cluster, set ``spark.checkpoint.dir`` to shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    local = tempfile.mkdtemp(prefix="riskloom-ckpt-")
    warnings.warn(
        f"spark.checkpoint.dir is unset; using the local folder {local}. "
        "Set it to shared storage on a cluster.",
        stacklevel=2,
    )
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/riskloom/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "riskloom", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    When the package is not installed on the executors, it is zipped once per
    application into the checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{checkpoint_root(spark)}/riskloom-pkg-{uuid.uuid4().hex[:8]}.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        local_zip = tempfile.mkstemp(suffix=".zip")[1]
    else:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        local_zip = local
    with zipfile.ZipFile(local_zip, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(local_zip)
    _SHIPPED.add(app)
