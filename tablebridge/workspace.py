"""Where jobs keep intermediate and published files, and which files they own.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session without that setting gets a folder of its own, because there
the machine-local disk is shared by every task.

Outputs written by this process are remembered, so that replacing or retiring
them may delete the old version.  Anything else that would be overwritten is moved
aside instead of deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from . import storage

_OWNED: set[str] = set()


class WorkspaceNotConfigured(RuntimeError):
    pass


def root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return str(sc.getCheckpointDir())
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablebridge-"))
        return str(sc.getCheckpointDir())
    raise WorkspaceNotConfigured(
        "set spark.checkpoint.dir to a folder that every executor can reach")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root; not created yet."""
    return f"{root(spark)}/tablebridge/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without recomputing
    ``df``, and every branch reads the same rows.
    """
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def claim(spark: SparkSession, path: str) -> str:
    """Record that this process wrote ``path``; returns the qualified path."""
    q = storage.qualify(spark, path)
    _OWNED.add(q)
    return q


def owns(spark: SparkSession, path: str) -> bool:
    q = storage.qualify(spark, path)
    # The path or a folder above it; looking these up takes the same time however many outputs are remembered.
    return any(q[:i] in _OWNED for i in (*(m.start() for m in re.finditer("/", q)), len(q)))


def retire(spark: SparkSession, path: str) -> str | None:
    """Remove an old version if this process wrote it, else move it aside.

    Returns the path it was moved to, or None when it was deleted or absent.
    """
    if not storage.exists(spark, path):
        return None
    if owns(spark, path):
        storage.delete(spark, path, recursive=True)
        _OWNED.discard(storage.qualify(spark, path))
        return None
    aside = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:8]}"
    storage.rename(spark, path, aside)
    return aside


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run Python inside tasks need the package on every executor; when
    it is not installed there, a zip of it is added to the context's Python
    files, which Spark distributes with the job.
    """
    import importlib.util
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tablebridge_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("pyspark")
    if spec is None:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="tablebridge-py-"), "tablebridge.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("tablebridge", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(target)
    sc._tablebridge_shipped = True
