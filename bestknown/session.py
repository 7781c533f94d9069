"""Spark session settings and the shared folder jobs write into.

Jobs that publish tables, export files or keep streaming progress write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder. Only a local session without
that setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that suit these jobs at any scale: adaptive execution coalesces
# small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "bestknown") -> SparkSession:
    """A local session for trying the library out or testing it."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When unset, a local session gets a new temporary folder; a cluster
    session must name one, since executors cannot share a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="bestknown-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` inside the checkpoint folder."""
    return f"{checkpoint_root(spark)}/bestknown/{job}/{uuid.uuid4().hex}"


def durable_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A folder for results of ``job`` over ``tables_dir`` that later sessions find again.

    It lies in the configured checkpoint folder itself; the folder that Spark
    makes there for its own checkpoints changes with every application.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/bestknown/{job}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per SparkContext.

    Jobs that run pandas functions on executors (workbook decoding) call
    this; the package is zipped on the driver and handed to ``addPyFile``,
    which distributes it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="bestknown-pkg-"), "bestknown.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
