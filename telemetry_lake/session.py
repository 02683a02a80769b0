"""Session-level helpers: where jobs may write, and how tables are read.

Jobs that land data or keep streaming state write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private temporary folder,
which is then registered as the session's checkpoint folder so every later job shares it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before running lake jobs"
        )
    root = tempfile.mkdtemp(prefix="telemetry-lake-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/telemetry-lake/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the lake's Parquet tables stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def copy_files(spark: SparkSession, folder: str, to: str) -> str:
    """Copy a folder's files to the new folder ``to``, but for hidden ones; returns ``to``."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil
    for name in list_names(spark, folder):
        if not name.startswith("."):
            (source, path), (target, new) = _fs(spark, f"{folder}/{name}"), _fs(spark, f"{to}/{name}")
            files.copy(source, path, target, new, False, spark.sparkContext._jsc.hadoopConfiguration())
    return to


def move_file(spark: SparkSession, path: str, to: str) -> None:
    """Rename one file."""
    (fs, source), (_, target) = _fs(spark, path), _fs(spark, to)
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} to {to}")


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of one small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_text(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a new text file that appears whole or not at all: it is written under a hidden name and then renamed."""
    fs, target = _fs(spark, path)
    parent, _, name = path.rpartition("/")
    _, draft = _fs(spark, f"{parent}/.{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft)
    try:
        first = True
        for some in batched(lines, 10_000):
            out.write((("" if first else "\n") + "\n".join(some)).encode())
            first = False
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(path)
