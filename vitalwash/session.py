"""Session helpers: the shared scratch folder and lineage cuts.

Jobs that write intermediate tables or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  A local session without
one uses its SQL warehouse folder; on a cluster that is an error, as the folder
might exist on one machine only.
Each call takes a fresh sub-folder, so concurrent runs never collide and no
run removes another's files.  Jobs that write their result drop the copies they
staged on the way (``dropping_staged``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Staged folders of the job that runs in a ``dropping_staged`` block.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession) -> int:
    """Cores the session can use, for sizing CPU-bound exchanges."""
    sc = _context(spark)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, sc.defaultParallelism) if sc is not None else shuffle


def scratch_root(spark: SparkSession) -> str:
    """The folder that all machines of this session share."""
    sc = _context(spark)
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if sc is None or not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_vitalwash"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for ``purpose`` under the shared scratch root."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared scratch folder
    and return a frame reading it back.

    Large-scope jobs whose plan reads one prepared input in several branches
    (fences, caps, means, modes) stage it here instead of parsing it again in
    every branch.  The table lives under the folder named by
    ``spark.checkpoint.dir`` (see ``scratch_path``): it is computed once,
    written once, needs no executor-side cache, and, unlike a cache, survives
    the loss of executors.  Each call writes a new folder; it stays unless the
    call is made in a ``dropping_staged`` block.  Rows are kept in one folder per
    value of the columns ``folders``, so that a filter on them reads only those.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    made = _STAGED.get()
    if made is not None:
        made.append(path)
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def dropping_staged(spark: SparkSession) -> Iterator[None]:
    """Remove what ``cut_lineage`` stages in this block when the block ends.

    The block must write its result; frames over staged copies are of no use
    after it.  Sessions without a SparkContext keep the copies.
    """
    made: list[str] = []
    token = _STAGED.set(made)
    try:
        yield
    finally:
        _STAGED.reset(token)
        for path in made:
            drop_folder(spark, path)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself earlier in this run."""
    sc = _context(spark)
    if sc is not None:
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with one session setting changed, then put it back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
