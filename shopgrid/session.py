"""SparkSession settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",  # a value that cannot be read fails a load instead of becoming NULL
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The session time zone is pinned to UTC so that order timestamps, which carry
    no zone, turn into the same calendar dates everywhere.
    """
    builder = SparkSession.builder.master(master).appName("shopgrid")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


#: Rows of a table that one partition of its shuffles is meant to hold.
PARTITION_ROWS = 1_000_000


def fit_shuffles(spark: SparkSession, rows: int) -> None:
    """Start shuffles with enough partitions for a table of so many rows, however few the session names.

    A task's share then stays the same as the table grows, and fits into its
    memory. Adaptive execution merges partitions that turn out small. The
    session keeps its largest number.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if (wanted := -(-rows // PARTITION_ROWS)) > now:
        spark.conf.set(setting, str(wanted))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from the session (SparkContext checkpoint dir or ``spark.checkpoint.dir``);
    jobs that materialise tables put them below it so that every executor can
    read them back after a loss.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir() or found
    if not found and spark.sparkContext.master.startswith("local"):
        # a local session has a single machine, so a fresh folder of its own is shared by all tasks
        found = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", found)
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set on this session; "
                           "set it to a folder shared by all executors")
    return found.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint dir for one job's tables."""
    return "/".join([checkpoint_dir(spark), "shopgrid", *parts])


def local_path(path: str) -> str:
    """Strip a file: scheme so local paths can be handled by os functions."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, through the Hadoop file system."""
    if is_local(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def file_states(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """(name, length, time of last change) of each file or folder that exists."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in filter(lambda p: path_exists(spark, p), paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
        found.append((hpath.getName(), status.getLen(), status.getModificationTime()))
    return found


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    if is_local(path):
        with open(local_path(path), encoding="utf-8") as handle:
            return handle.read()
    rows = spark.read.text(path).collect()
    return "\n".join(r.value for r in rows)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small pointer file so that readers see the old or the new text, never half."""
    if is_local(path):
        target = local_path(path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        tmp = target + ".tmp"
        with open(tmp, "w", encoding="utf-8") as handle:
            handle.write(text)
        os.replace(tmp, target)
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(final):
        fs.delete(final, False)
    fs.rename(tmp, final)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Grouped maps and broadcast models refer to code in this package; the
    package is zipped once on the driver and added to the session's Python
    files, from where Spark hands it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "shopgrid.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)
