"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kassa.config import shared_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(df: DataFrame, label: str) -> str:
    """A path in the cluster's shared folder that nothing has used yet."""
    return f"{shared_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: what follows reads the written rows, so a lost executor
    costs no recomputation of ``df`` and ``df`` is computed once. The shuffle files
    of the write are dropped at its end, not when Spark's driver next collects garbage.
    """
    path, conf = new_folder(df, label), df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, "false")
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this run and nothing needs any more."""
    jvm = df.sparkSession._jvm
    folders = {name.rsplit("/", 1)[0] for name in df.inputFiles()}
    for name in folders:
        path = jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
