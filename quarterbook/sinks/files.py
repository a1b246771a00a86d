"""Small file-system helpers that run through Hadoop's FileSystem API.

They only rename or list paths; data never passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def single_part_file(spark: SparkSession, folder: str, suffix: str = "") -> str:
    """Path of the only data file Spark wrote in ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    parts = [
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith("part-") and st.getPath().getName().endswith(suffix)
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders directly inside ``folder`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
