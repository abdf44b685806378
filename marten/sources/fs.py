"""Small file-system helpers over the session's Hadoop file system.

Paths may be local, HDFS or object-store URIs; every call goes through the
Hadoop FileSystem that Spark itself uses for the path, so the same code runs
on a laptop and on a cluster.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def literal(path: str) -> str:
    """The path with its glob characters escaped, as Spark's readers expand them."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """(path, the same as an encoded URI, size in bytes) of every visible data file under ``path``.

    Names starting with '_' or '.' (commit markers, staging folders, checksums)
    are skipped, the same rule Spark's file sources apply.  The store lists the
    whole tree in one call.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    top = fs.getFileStatus(p).getPath().toUri().getPath()
    out, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        uri = file.getPath().toUri()
        if not any(map(_hidden, uri.getPath().removeprefix(top).split("/"))):
            out.append((file.getPath().toString(), uri.toString(), int(file.getLen())))
    return sorted(out)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible and hidden entries directly under ``path`` (empty if absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fails if it already exists, so creation is the commit point."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all that is in it; callers name only folders that they made themselves."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
