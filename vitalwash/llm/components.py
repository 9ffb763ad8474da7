"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged


def _mark(links: DataFrame) -> tuple:
    """A value that changes whenever the set of links changes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _minima(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches.

    ``links`` has two columns of one orderable type, in any direction, with
    repeats and loops allowed.  Returns ``node, root`` for every node that has
    a link to another node and is not itself its root.

    Each pass hangs all larger neighbours of a node on its smallest neighbour
    (large star), then all smaller neighbours and the node itself (small
    star), until the links are stars around the roots; the number of passes
    grows with the logarithm of the component size.  Every pass is written to
    the shared checkpoint folder, so lineage stays short and a lost executor
    costs one pass at most.  Minima are combined before the shuffle; joins on
    a hub's key can be split by adaptive execution.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs = staged(pairs)
    before = _mark(pairs)
    if not before[0]:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_minima(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        large = staged(large, instead_of=(pairs,))
        small = large.join(_minima(large), "a")
        pairs = staged(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
            .unionByName(small.select("a", F.col("low").alias("b"))).distinct(), instead_of=(large,))
        now = _mark(pairs)
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
