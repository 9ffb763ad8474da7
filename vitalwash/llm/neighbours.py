"""Nearest vectors by cosine, with vantage-point trees.

Every task cuts its vectors into shards and builds a tree of each: a node takes
one of its vectors as vantage point and halves the rest by their distance from
it.  By the triangle inequality, the distance of a query from a vantage point
tells how near the vectors of either half can be, so most leaves are never
compared.  Distances are those between unit vectors, which order pairs as
their cosine does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.embeddings import has_direction, unit_vectors
from vitalwash.llm.staging import staged
from vitalwash.llm.topk import best_per_group, ranked

#: Vectors of one tree, of one leaf, and queries searched for in one job and at once.
SHARD = 65536
LEAF = 128
BLOCK = 16384
CHUNK = 1024
#: Distances of unit vectors are right to about 1e-8, cosines to 1e-15.
SLACK = 1e-7


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class VantageTree:
    """A tree over unit vectors ``x``; ``order`` lists them leaf by leaf."""

    def __init__(self, x: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(x))
        self.leaves: list[slice] = []
        #: Per node: vantage point, farthest vector inside, nearest and farthest outside.
        self.points, self.limits = [], []
        #: Per leaf, the nodes above it and whether it lies outside their vantage radius.
        self.paths: list[list[tuple[int, bool]]] = []
        todo = [(0, len(x), [])]
        while todo:
            low, high, path = todo.pop()
            if high - low <= leaf:
                self.leaves.append(slice(low, high))
                self.paths.append(path)
                continue
            part = self.order[low:high]
            away, half = _distance(x[part] @ x[part[0]]), (high - low) // 2
            by = np.argpartition(away, half)
            self.order[low:high], away = part[by], away[by]
            node = len(self.points)
            self.points.append(part[0])
            self.limits.append((away[:half].max(), away[half:].min(), away[half:].max()))
            todo += [(low, low + half, path + [(node, False)]), (low + half, high, path + [(node, True)])]

    def bounds(self, q: np.ndarray, x: np.ndarray) -> np.ndarray:
        """For each query and leaf, a distance that no vector of the leaf goes below."""
        out = np.zeros((len(q), len(self.leaves)))
        if self.points:
            away = _distance(q @ x[self.points].T)
            inside, nearest, farthest = np.array(self.limits).T
            gaps = np.stack([away - inside, np.maximum(nearest - away, away - farthest)])
            for i, path in enumerate(self.paths):
                for node, outside in path:
                    np.maximum(out[:, i], gaps[int(outside), :, node], out=out[:, i])
        return out


def _search(tree: VantageTree, x: np.ndarray, ids: np.ndarray, q: np.ndarray, names: np.ndarray, k: int,
            relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query: its place, their ids, cosines."""
    bound = tree.bounds(q, x)
    home = bound.argmin(1)
    kth = np.full(len(q), -np.inf)
    who, what, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    # Each query first sees its nearest leaf, which tells how far the others matter.
    for first in (True, False):
        for i, leaf in enumerate(tree.leaves):
            near = (bound[:, i] - SLACK) * relax <= np.where(kth > -np.inf, _distance(kth), np.inf)
            rows = np.flatnonzero((home == i) if first else near & (home != i))
            if not len(rows):
                continue
            members = tree.order[leaf]
            a, b = np.nonzero(q[rows] @ x[members].T >= kth[rows, None] - 1e-12)
            a, b = rows[a], members[b]
            other = names[a] != ids[b]
            a, b = a[other], b[other]
            # Summed row by row, equal vectors get equal cosines and ties go by id.
            who, what = np.append(who, a), np.append(what, ids[b])
            score = np.append(score, np.einsum("ij,ij->i", q[a], x[b]))
            best = best_per_group(who, score, what, k)
            who, what, score = who[best], what[best], score[best]
            last = np.flatnonzero(np.append(who[1:] != who[:-1], True)) if len(who) else best
            full = np.diff(np.append(-1, last)) == k
            kth[who[last[full]]] = score[last[full]]
    return who, what, score


def nearest_vectors(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", *,
                    k: int = 5, relax: float = 1.0, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the largest cosine for every query, best first.

    Returns ``query_id, rank`` (from 1), ``key`` and ``score``, the cosine in
    double precision; ties go to the smaller key.  A row is no neighbour of a
    query with the same key.  Rows and queries without a key take no part, nor
    do vectors that are NULL, empty or zero or hold a NULL, NaN or infinite
    component; a shorter vector counts as padded with zeros.

    ``relax`` multiplies the distance that a leaf must come within: 1 finds the
    true neighbours, larger factors compare fewer leaves and may miss some.
    Queries go to all tasks in blocks of about ``block``, so memory is bounded
    by the block and the shard.
    """
    usable = F.col(key).isNotNull() & has_direction(vector)
    points = rows.where(usable).select(F.col(key).alias("id"), F.col(vector).alias("vec"))
    asked = staged(queries.where(usable).select(F.col(key).alias("id"), F.col(vector).alias("vec")))
    total, width = asked.agg(F.count("*"), F.max(F.size("vec"))).first()
    width = max(width or 0, points.agg(F.max(F.size("vec"))).first()[0] or 0)
    blocks = max(1, -(-total // block))
    found = None
    for i in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow()
        names, q = np.asarray(part["id"], np.int64), unit_vectors(part["vec"], width) if len(part) else None

        def search(batches: Iterator[pa.RecordBatch], names=names, q=q) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []

            def results() -> Iterator[pa.RecordBatch]:
                table = pa.Table.from_batches(held)
                held.clear()
                x, ids = unit_vectors(table["vec"], width), np.asarray(table["id"], np.int64)
                tree = VantageTree(x)
                for at in range(0, len(names), CHUNK):
                    who, what, score = _search(tree, x, ids, q[at:at + CHUNK], names[at:at + CHUNK], k, relax)
                    yield pa.RecordBatch.from_arrays([pa.array(names[at + who]), pa.array(what), pa.array(score)],
                                                     names=["query_id", key, "score"])

            for whole in batches:
                for at in range(0, len(whole), shard):
                    held.append(whole.slice(at, shard))
                    if sum(map(len, held)) >= shard:
                        yield from results()
            if sum(map(len, held)) and len(names):
                yield from results()

        some = staged(points.mapInArrow(search, f"query_id long, `{key}` long, score double"))
        found = some if found is None else found.unionByName(some)
    return ranked(found, "query_id", [F.desc("score"), F.col(key)], k, spread=key).select(
        "query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every embedding whose id 50 divides."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 50 == 0))
