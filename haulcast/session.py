"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import threading
import types
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def cluster_session(app: str = "haulcast") -> SparkSession:
    """The session that ``spark-submit`` or the environment describes, with time zone UTC."""
    spark = SparkSession.builder.appName(app).config("spark.sql.session.timeZone", "UTC").getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "haulcast") -> SparkSession:
    """A local session for development and tests: UTC, no web UI, adaptive execution on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Over TCP, every Python task waits some 40 ms for acknowledgements.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one only when none is configured."""
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="haulcast-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/haulcast/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """``path`` without a ``file:`` scheme, for Python-side file access."""
    return path[len("file:") :] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any shared store works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


_SHIPPED: set[tuple[str, str]] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession, package: types.ModuleType) -> None:
    """Make ``package`` importable in Python workers, as ``--py-files`` does.

    Jobs that run Python on executors (``mapInPandas``, ``applyInPandas``)
    call this, so they work whether or not the package is installed there.
    The package is zipped once per application in the driver's temporary
    folder; Spark sends it to the executors.  Jobs of several threads may ask
    at once: the first ships it and the others wait.
    """
    with _SHIPPING:
        key = (spark.sparkContext.applicationId, package.__name__)
        if key in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(package.__file__))
        parent = os.path.dirname(root)
        archive = os.path.join(tempfile.mkdtemp(prefix="haulcast-py-files-"), f"{package.__name__}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for dirpath, dirnames, files in os.walk(root):
                dirnames[:] = [d for d in dirnames if d != "__pycache__"]
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(dirpath, name)
                        z.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(key)


__all__ = ["cluster_session", "local_session", "ensure_checkpoint_dir", "work_dir", "exists", "is_dir", "list_dirs", "local_path", "ship_package"]
