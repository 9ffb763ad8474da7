"""Intermediate tables of jobs with large shuffles."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from vitalwash.session import scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that this process wrote, by the frame that reads them.
_MADE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, instead_of: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Write ``df`` as a new table in the shared checkpoint folder and read it back.

    The shuffle files of the query go once it is done: the table has taken
    their place.  So do the tables behind ``instead_of``, frames that this
    function returned earlier and that nothing needs any more.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "stage")
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    for old in instead_of:
        if made := _MADE.pop(old, None):
            folder = spark._jvm.org.apache.hadoop.fs.Path(made)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    out = spark.read.parquet(path)
    _MADE[out] = path
    return out
