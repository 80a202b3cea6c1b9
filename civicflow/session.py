"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every civicflow session relies on. The time zone is pinned so
#: that wall-clock trip times and broker instants render the same everywhere.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "civicflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with civicflow's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, {**DEFAULT_CONF, **(conf or {})}[key])
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and outboxes below it, so that a lost
    executor never takes job state with it. Where the setting is absent, a
    folder of the warehouse is used, which driver and executors share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_jobs"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/civicflow/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, so it
    is computed once; a lost executor re-reads it instead of recomputing.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``civicflow`` importable in Python workers (``addPyFile``), once per application.

    Steps that run Python inside tasks import this package on the executors.
    The driver zips it and Spark copies the zip to every executor, whatever
    storage the job's folders lie on.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="civicflow-"), "civicflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, names in os.walk(package_dir):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
