"""Near-duplicate vectors by cosine, compared within and between k-means cells.

Distinct vectors are assigned to cells by spherical k-means.  If two vectors
within the angle ``t`` lie in different cells, both lie within ``t`` of the
plane between the two centroids; so a vector is compared with another cell only
where it is that near to the border, and no pair is missed.  Cells are cut into
blocks of bounded size, and each pair of blocks is one matrix product in double
precision.  Tight, separate cells leave few border vectors; for vectors without
any structure the work nears that of comparing all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.components import component_roots
from vitalwash.llm.staging import staged

#: Vectors that one block holds on average, and rows compared at once.
BLOCK = 8192
CHUNK = 256


def unit_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors as rows, in double precision; short vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat, lengths = np.asarray(column.flatten(), dtype=np.float64), np.asarray(column.value_lengths())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def has_direction(vector: str) -> Column:
    """Whether a vector has a cosine with others: not NULL, empty or zero, and all components finite."""
    return F.coalesce(F.expr(f"""`{vector}` IS NOT NULL AND size(`{vector}`) > 0
        AND forall(`{vector}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
        AND exists(`{vector}`, x -> x <> 0)"""), F.lit(False))


def _centroids(vectors: DataFrame, cells: int, width: int, rounds: int) -> np.ndarray:
    """Spherical k-means over all vectors; only sums per cell reach the driver."""
    start = vectors.orderBy(F.xxhash64("node"), "node").limit(cells).select("vec").toArrow()
    centres = unit_vectors(start.column(0), width)
    for _ in range(rounds if cells > 1 else 0):
        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(centres)
            for batch in batches:
                if len(batch):
                    x = unit_vectors(batch.column(0), width)
                    np.add.at(total, (x @ centres.T).argmax(1), x)
            cell, axis = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(axis), pa.array(total[cell, axis])], names=["cell", "axis", "x"])

        parts = vectors.select("vec").mapInArrow(sums, "cell long, axis long, x double")
        found = parts.groupBy("cell", "axis").agg(F.sum("x").alias("x")).toArrow()
        moved = np.zeros_like(centres)
        moved[np.asarray(found["cell"]), np.asarray(found["axis"])] = np.asarray(found["x"])
        size = np.linalg.norm(moved, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, moved / np.maximum(size, 1e-9), centres)
    return centres


def _pairs_of_blocks(centres: np.ndarray, blocks: np.ndarray, width: int, threshold: float):
    """Send each vector to every pair of blocks in which it may have a partner.
    ``blocks``: number of blocks of each cell."""
    first = np.concatenate(([0], np.cumsum(blocks)))
    owner = np.repeat(np.arange(len(blocks)), blocks)
    reach = np.sqrt(1 - threshold * threshold) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 512 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 1024):
                batch = whole.slice(i, 1024)
                x = unit_vectors(batch.column("vec"), width)
                near = x @ centres.T
                home = near.argmax(1)
                gap = apart[home] if apart is not None else np.sqrt(np.maximum(
                    0, 2 - 2 * np.einsum("id,jd->ij", centres[home], centres)))
                open_to = near - near[np.arange(len(x)), home][:, None] >= -reach * gap - 1e-9
                salt = np.asarray(batch.column("node")).astype(np.int64).view(np.uint64) >> np.uint64(20)
                own = first[home] + (salt % blocks[home].astype(np.uint64)).astype(np.int64)
                row, other = np.nonzero(open_to[:, owner])
                low, high = np.minimum(own[row], other), np.maximum(own[row], other)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(low * first[-1] + high), pa.array(own[row] == low)]
                    + [batch.column(c).take(pa.array(row)) for c in ("node", "copies", "vec")],
                    names=["pair", "is_low", "node", "copies", "vec"])
    return run


def _compare(blocks: int, width: int, threshold: float):
    """Links of one pair of blocks: a count per vector, and a spanning forest."""
    def run(table: pa.Table) -> pa.Table:
        pair, low = table["pair"][0].as_py(), np.asarray(table["is_low"])
        same = pair // blocks == pair % blocks
        node, copies = np.asarray(table["node"]), np.asarray(table["copies"])
        x = unit_vectors(table["vec"], width)
        left = np.arange(len(x)) if same else np.flatnonzero(low)
        right = left if same else np.flatnonzero(~low)
        count, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for i in range(0, len(left), CHUNK):
            rows = left[i:i + CHUNK]
            linked = x[rows] @ x[right].T >= threshold
            if same:
                linked[np.arange(len(rows)), np.arange(i, i + len(rows))] = False
            count[rows] += linked @ copies[right]
            if not same:
                count[right] += copies[rows] @ linked
            for k in np.flatnonzero(linked.any(1)):
                old = np.unique(np.append(root[right[linked[k]]], root[rows[k]]))
                if len(old) > 1:
                    root[np.isin(root, old[1:])] = old[0]
        some, moved = np.flatnonzero(count), np.flatnonzero(root != np.arange(len(x)))
        return pa.table({
            "node": np.concatenate([node[some], node[moved]]),
            "other": pa.array(np.concatenate([node[some], node[root[moved]]])),
            "links": np.concatenate([count[some], np.zeros(len(moved), np.int64)])})
    return run


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", *,
                    threshold: float = 0.9, block: int = BLOCK, rounds: int = 3) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and keep one per group.

    Returns one row per input row: ``key, n_links`` (other rows linked
    directly), ``component_id`` (smallest key reachable) and ``kept`` (the key
    is that smallest one).  Vectors that are NULL, empty or zero, or hold a
    NULL, NaN or infinite component, link with nothing; a shorter vector counts
    as padded with zeros.  Repeated rows link with each other.  NULL keys are
    ignored when the smallest is sought; a row without any key in its group has
    component NULL and is not kept.  Distinct vectors are told apart by a
    64-bit hash.
    """
    one = rows.select(F.col(key).alias("id"), F.when(has_direction(vector), F.col(vector)).alias("vec"))
    one = one.withColumn("node", F.when(F.col("vec").isNotNull(), F.xxhash64("vec")))
    distinct = staged(one.where("vec is not null").groupBy("node").agg(
        F.first("vec").alias("vec"), F.count("*").alias("copies"), F.min("id").alias("first")))
    total, width = distinct.agg(F.count("*"), F.max(F.size("vec"))).first()
    alone = one.where("vec is null").select(
        F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
        F.col("id").isNotNull().alias("kept"))
    if not total:
        return alone
    cells = min(1024, -(-total // block))
    centres = _centroids(distinct, cells, width, rounds)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, n = np.unique((unit_vectors(batch.column(0), width) @ centres.T).argmax(1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    sizes = np.zeros(cells, np.int64)
    for cell, n in distinct.select("vec").mapInArrow(homes, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sizes[cell] = n
    blocks = np.maximum(1, -(-sizes // block))
    sent = distinct.select("node", "copies", "vec").mapInArrow(
        _pairs_of_blocks(centres, blocks, width, threshold),
        "pair long, is_low boolean, node long, copies long, " + f"vec {distinct.schema['vec'].dataType.simpleString()}")
    found = staged(sent.groupBy("pair").applyInArrow(
        _compare(int(blocks.sum()), width, threshold), "node long, other long, links long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(found.where("node <> other").select("node", "other"))
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    labels = staged(distinct.select("node", "first", "copies").join(linked, "node", "left")
                         .withColumn("root", F.coalesce("root", "node")))
    lowest = labels.groupBy("root").agg(F.min("first").alias("component_id"))
    per_node = labels.join(lowest, "root").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = one.where("vec is not null").select("id", "node").join(per_node, "node").select(
        F.col("id").alias(key), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
    return joined.unionByName(alone)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and group."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
