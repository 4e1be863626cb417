"""Small files in the cluster's shared storage, through Spark's own file systems."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


LOCAL = r"^file:/+"


def norm_path(path: str) -> str:
    """One spelling for a local file, with or without its scheme; other URIs stay whole."""
    return re.sub(LOCAL, "/", path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path``, and the file system it lies in."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it does not exist."""
    path, fs = file_system(spark, folder)
    return sorted(found.getPath().getName() for found in fs.listStatus(path)) if fs.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    at, fs = file_system(spark, path)
    stream = fs.open(at)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that readers see whole or not at all; fails if it exists."""
    at, fs = file_system(spark, path)
    unfinished, _ = file_system(spark, f"{path.rpartition('/')[0]}/_unfinished-{path.rpartition('/')[2]}")
    stream = fs.create(unfinished, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if fs.exists(at) or not fs.rename(unfinished, at):
        raise FileExistsError(f"{path} exists already")


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so that of several jobs only one gets it."""
    at, fs = file_system(spark, path)
    try:
        fs.create(at, False).close()
    except Py4JJavaError as exc:
        if fs.exists(at):
            return False
        raise exc
    return True
