"""Tables that hold one row per key, the newest write winning.

Column stores such as Cassandra replace a row when its key is written again.
``upsert`` gives a Parquet table the same behaviour: only the partitions that
received rows are read and rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.session import drop_folder, scratch_path


def newest_per_key(rows: DataFrame, key: Sequence[str], newest: Sequence[str]) -> DataFrame:
    """One whole row per ``key``: the one with the greatest ``newest`` columns.

    All columns come from that row, NULLs included.  ``newest`` must differ
    between the rows of a key.  The maximum is combined before the shuffle, so
    a key that was written very often is no burden for one task.
    """
    rest = [c for c in rows.columns if c not in key]
    order = [*newest, *(c for c in rest if c not in newest)]
    return (rows.groupBy(*key).agg(F.max(F.struct(*order)).alias("__row"))
            .select(*key, "__row.*").select(*rows.columns))


def upsert(spark: SparkSession, table: str, rows: DataFrame, *, schema: str, key: Sequence[str],
           newest: Sequence[str], partition: str) -> None:
    """Write ``rows`` to the keyed Parquet ``table``, which is partitioned by
    ``partition``, a column of the key.

    Stored rows stay unless a newer row has their key; older rows than the
    stored one are ignored, so loading the same rows again changes nothing.
    The new contents of the touched partitions are written to a scratch folder
    first.  If replacing the partitions fails half-way that folder stays, and
    loading again from the same rows and that folder restores the table.
    """
    stored = spark.read.schema(schema).parquet(table)
    touched = rows.select(partition).distinct()
    both = rows.select(*stored.columns).unionByName(stored.join(touched, partition, "left_semi"))
    merged = scratch_path(spark, "upsert")
    newest_per_key(both, key, newest).write.parquet(merged)
    # Rebalancing gives each partition few files, but splits large ones.
    (spark.read.parquet(merged).hint("rebalance", partition).write.partitionBy(partition)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table))
    drop_folder(spark, merged)


def not_superseded(rows: DataFrame, stored: DataFrame, key: Sequence[str], newest: Sequence[str]) -> DataFrame:
    """The rows for which ``stored`` holds no equally new or newer row of the
    same key: what to send to a store that lets every write win."""
    known = stored.select(*key, F.struct(*newest).alias("__stored"))
    return (rows.join(known, list(key), "left")
            .filter(F.col("__stored").isNull() | (F.struct(*newest) > F.col("__stored")))
            .select(*rows.columns))
