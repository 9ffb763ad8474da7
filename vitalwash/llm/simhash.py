"""SimHash near-duplicate detection with covering hash tables.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes
of its word shingles.  Two texts are linked when their fingerprints differ in
at most ``radius`` bits.

Candidates come from a covering family of bit masks.  Bit ``i`` of the
fingerprint gets a nonzero code of ``radius + 1`` bits, and there is a table
for each nonzero vector ``v`` of that length, which keeps the bits whose code
has an odd product with ``v``.  Any ``radius`` codes leave some ``v``
orthogonal to them all, so two fingerprints within the radius agree on every
kept bit of at least one table: no link is missed.

Equal fingerprints are merged before anything else, so exact copies cost one
row.  A bucket yields a spanning forest of its links instead of all pairs, and
a bucket beyond ``BUCKET`` fingerprints is divided by the same masks over its
free bits, as often as needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.components import component_roots
from vitalwash.llm.staging import staged

#: Most fingerprints of one bucket that are compared in one go.
BUCKET = 1 << 15


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], 42) for s, e in zip(starts, ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key, fp`` for every row of ``docs``; NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"id {kind}, fp long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks over the bits not in ``fixed``, one for each table."""
    free = [i for i in range(64) if not fixed >> i & 1]
    codes = [(i, n % (2 ** (radius + 1) - 1) + 1) for n, i in enumerate(free)]
    return [sum(1 << i for i, code in codes if (code & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _buckets(radius: int):
    """Rows of every table: bucket key, fingerprint, bits that the bucket fixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps, fixed = (np.asarray(c).astype(np.int64).view(np.uint64) for c in batch.columns)
            for known in np.unique(fixed):
                own = fps[fixed == known]
                for mask in covering_masks(radius, int(known)):
                    kept = np.uint64(mask | int(known))
                    salt = np.uint64(xxhash.xxh64_intdigest(int(kept).to_bytes(8, "little")))
                    bucket = (own & kept ^ salt) * np.uint64(0x9E3779B97F4A7C15)
                    bucket ^= bucket >> np.uint64(32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in (bucket, own, np.full(len(own), kept))],
                        names=["bucket", "fp", "fixed"])
    return run


def spanning_links(fps: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that join exactly those distinct fingerprints joined by steps within the radius."""
    source, target = [], []
    left, queue = fps, []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = np.bitwise_count(left ^ at) <= radius
        if near.any():
            found = left[near]
            source += [at] * len(found)
            target += found.tolist()
            queue += list(found)
            left = left[~near]
    return source, target


def _links(radius: int, most: int):
    """Links within each bucket; buckets arrive whole and in order.  Members of
    a bucket of over ``most`` come back with ``b`` NULL, to be divided."""
    def compare(bucket: np.ndarray, fps: np.ndarray, fixed: np.ndarray) -> pa.RecordBatch | None:
        start = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        size = np.diff(np.append(start, len(bucket)))
        two = start[size == 2]
        two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= radius]
        a, b = [fps[two]], [fps[two + 1]]
        for s, n in zip(start[size > 2], size[size > 2]):
            x, y = spanning_links(fps[s:s + n], radius)
            a.append(np.array(x, np.uint64))
            b.append(np.array(y, np.uint64))
        return rows(np.concatenate(a), np.concatenate(b), None)

    def rows(a, b, fixed) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([
            pa.array(a.view(np.int64)), none if b is None else pa.array(b.view(np.int64)),
            none if fixed is None else pa.array(fixed.view(np.int64))], names=["a", "b", "fixed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.uint64)] * 3
        large = None  # the key of a bucket that is being passed on
        for batch in batches:
            new = [np.asarray(c).view(np.uint64) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)]
            if not len(held[0]):
                continue
            if large is not None:
                end = int(np.argmax(held[0] != large)) if (held[0] != large).any() else len(held[0])
                yield rows(held[1][:end], None, held[2][:end])
                held = [x[end:] for x in held]
                if not len(held[0]):
                    continue
                large = None
            last = int(np.argmax(held[0] == held[0][-1]))
            if last:
                yield compare(*(x[:last] for x in held))
                held = [x[last:] for x in held]
            if len(held[0]) > most:
                large = held[0][0]
                yield rows(held[1], None, held[2])
                held = [x[:0] for x in held]
        if len(held[0]):
            yield compare(*held)
    return run


def fingerprint_links(fps: DataFrame, radius: int = 4, most: int = BUCKET) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints in the one column of
    ``fps`` that join all those within ``radius`` bits of each other, directly
    or through others."""
    work = fps.select(F.col(fps.columns[0]).alias("fp"), F.lit(0).cast("long").alias("fixed"))
    found = None
    while True:
        table = work.mapInArrow(_buckets(radius), "bucket long, fp long, fixed long")
        step = staged(table.repartition("bucket").sortWithinPartitions("bucket", "fp")
                           .mapInArrow(_links(radius, most), "a long, b long, fixed long"))
        links = step.where("b is not null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        work = step.where("b is null").select(F.col("a").alias("fp"), "fixed")
        if work.isEmpty():
            return found


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", *,
                   shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group near-duplicate texts.

    Returns ``key, fingerprint, component_id`` for every row of ``docs``:
    the fingerprint as 16 hexadecimal digits and the smallest key of the
    row's group.  Texts without a word, NULL among them, have fingerprint zero
    and form a group like any other.  Repeated rows stay; NULL keys are
    ignored when the smallest is sought, and a group of NULL keys alone has
    component NULL.  Other columns are not read.
    """
    rows = staged(fingerprints(docs, key, text, shingle))
    nodes = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = component_roots(fingerprint_links(nodes.select("fp"), radius))
    linked = roots.select(F.col("node").alias("fp"), "root").unionByName(
        roots.select(F.col("root").alias("fp"), "root").distinct())
    labels = staged(nodes.join(linked, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")))
    lowest = labels.groupBy("root").agg(F.min("first").alias("component_id"))
    by_fp = labels.join(lowest, "root").select("fp", "component_id")
    return rows.join(by_fp, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
