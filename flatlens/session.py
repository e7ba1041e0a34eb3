"""Session helpers: a local session for development, and durable work folders.

Intermediate tables that cut lineage are written under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system). Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LOCAL_DIR: dict[str, str] = {}


def local_session(app: str = "flatlens", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session tuned like the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for intermediate tables"
        )
    key = sc.applicationId
    if key not in _LOCAL_DIR:
        _LOCAL_DIR[key] = tempfile.mkdtemp(prefix="flatlens-")
    sc.setCheckpointDir(_LOCAL_DIR[key])
    return sc.getCheckpointDir() or _LOCAL_DIR[key]


_MADE: set[str] = set()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one job's output, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/flatlens-work/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def lasting_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder path that stays the same for the same inputs, so later runs find earlier work.

    With ``spark.checkpoint.dir`` set it outlives the session. A single input file counts as
    another input once it is replaced; a folder is expected to grow and keeps its path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    states = [input_signature(spark, p) if is_file(spark, p) else p for p in inputs]
    digest = hashlib.sha256(repr(states).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/flatlens-work/{name}-{digest}"


def materialize(df, path: str):
    """Write ``df`` as Parquet at ``path`` and return the table read back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Done once per application, before the first job that runs Python on executors. On a
    cluster the package ships with the job instead (``spark-submit --py-files
    flatlens.zip`` or an installed package), so nothing is staged in a machine-local folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="flatlens-pkg-")
    archive = os.path.join(out_dir, "flatlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder inside a work folder that :func:`work_path` gave out in this process.

    Refuses any other path, so nothing that came from an argument, a setting or the data
    is ever removed.
    """
    if ".." in path or not any(path.startswith(made + "/") for made in _MADE):
        raise ValueError(f"not inside a work folder of this run: {path}")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names one file, in whatever store it lies."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that a stream with this checkpoint folder finished; -1 if none."""
    fs, commits = _file_system(spark, f"{checkpoint}/commits")
    if not fs.exists(commits):
        return -1
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def input_signature(spark: SparkSession, path: str) -> tuple:
    """(path, length, state) of an input, used to key reusable outputs.

    The state is the modification time of a file, and for a folder a hash over the names, lengths
    and modification times of all files below it, so a rewritten inner file is noticed.
    """
    fs, jpath = _file_system(spark, path)
    if not fs.exists(jpath):
        return (path, -1, -1)
    status = fs.getFileStatus(jpath)
    if status.isFile():
        return (path, int(status.getLen()), int(status.getModificationTime()))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.agg(F.coalesce(F.sum("length"), F.lit(0)),
                      F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()
    return (path, *state)


__all__ = [
    "local_session",
    "checkpoint_root",
    "work_path",
    "lasting_path",
    "path_exists",
    "input_signature",
]
