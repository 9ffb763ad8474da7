"""Packing token sequences into training sequences of a fixed length.

A document's ids with an end id are cut only if they are longer than one
sequence.  Full pieces are sequences by themselves; the others are packed by
the sum-of-squares rule: each piece goes where the sum, over all gap sizes, of
the squared number of open sequences with that gap becomes smallest.  Pieces
come longest first, and a new sequence is opened only when no open one has
room, which leaves the fewest gaps at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged
from vitalwash.llm.tokens import text_encoder, text_slices, tokenizer_file

#: Pieces that one task packs on average.
PIECES = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", *,
                 end_id: int = 0, length: int = 2048) -> DataFrame:
    """Encode whole texts and cut those of over ``length`` ids.

    Returns ``key, piece, start, length`` and ``ids`` (little-endian unsigned
    32-bit integers) per piece.  The first piece of a cut text takes what is
    left over, so all others are full.  NULL text is empty and gives the end id
    alone.  Repeated rows give repeated pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                row, piece, start, size, ids = [], [], [], [], []
                for k, found in enumerate(encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    found += last
                    total = len(found) // 4
                    cuts = [0, *range(total % length or length, total + 1, length)]
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:] or [total])):
                        row.append(k), piece.append(p), start.append(a), size.append(b - a)
                        ids.append(found[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("id", key)


class OpenSequences:
    """Sequences with room left, by the size of their gap."""

    def __init__(self, length: int):
        self.length, self.next = length, 0
        self.count = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        room = np.flatnonzero(self.count[size:self.length])
        if len(room):
            # Change of the sum of squares if the gap size + room becomes room.
            change = np.where(room > 0, 2 * self.count[room] + 1, 0) - 2 * self.count[size + room] + 1
            left = int(room[change.argmin()])
            self.count[size + left] -= 1
            at = self.open[size + left].pop()
        else:
            left, at = self.length - size, self.next
            self.next += 1
        if left:
            self.count[left] += 1
            self.open[left].append(at)
        return at, self.length - left - size


def pack_pieces(pieces: DataFrame, *, length: int = 2048, per_task: int = PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a column ``length``.

    ``length`` values lie between 1 and the given maximum.  Full pieces stay
    where they are and get negative sequence numbers.  The others are dealt at
    random to tasks of about ``per_task`` pieces, each of which packs its own,
    longest first; the more pieces share a task, the fewer gaps stay open.
    Sequence numbers are unique, not consecutive.  Other columns pass through.
    """
    pieces = staged(pieces)
    full, pieces = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    tasks = max(1, -(-pieces.count() // per_task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, packed = TaskContext.get().partitionId() << 40, OpenSequences(length)
        for batch in batches:
            found = np.array([packed.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    names = [f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    packed = (pieces.select(*names).repartition(tasks, F.xxhash64(*names)).sortWithinPartitions(F.desc("length"))
              .mapInArrow(run, schema))
    return packed.unionAll(full.select(*names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                                       F.lit(0).cast("long").alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of every packed sequence, joined in order of offset."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
