"""Token ids in compressed files that can be searched: a wavelet matrix per shard.

A shard holds the ids of many documents, one after another, as bit planes.
The top bits of all ids form the first plane; the ids are then parted by that
bit, zeros first, and the next bits form the next plane.  With the number of
ones before every 512th bit, a token can be read, counted up to any position,
or found by its occurrence, from the planes alone.  Each shard is one Parquet
file that Spark writes and commits, so any storage Spark knows will do, and a
lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged
from vitalwash.llm.tokens import text_encoder, text_slices, tokenizer_file
from vitalwash.session import scratch_path

#: Ids after which a shard is closed; documents are never divided.
SHARD = 1 << 22
STEP = 512


class WaveletMatrix:
    """Ids as bit planes, from the top bit down."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes]):
        self.size, self.planes, self.ones = size, planes, [np.frombuffer(x, "<u4") for x in ones]
        self.words = [np.frombuffer(p, np.uint8) for p in planes]
        self.zeros = [size - int(x[-1]) for x in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones, bits = [], [], max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for b in reversed(range(bits)):
            bit = (ids & ids.dtype.type(1 << b)) != 0
            packed = np.packbits(bit)
            steps = np.bitwise_count(np.pad(packed, (0, -len(packed) % (STEP // 8)))).reshape(-1, STEP // 8).sum(1)
            planes.append(packed.tobytes())
            ones.append(np.concatenate(([0], np.cumsum(steps))).astype("<u4").tobytes())
            ids = np.concatenate((ids.compress(~bit), ids.compress(bit)))
        return cls(len(ids), planes, ones)

    def _ones_before(self, k: int, i: int) -> int:
        step = i // STEP
        rest = self.words[k][step * STEP // 8:i // 8]
        count = int(self.ones[k][step]) + int(np.bitwise_count(rest).sum(dtype=np.int64))
        return count + (int(self.words[k][i // 8]) >> (8 - i % 8)).bit_count() if i % 8 else count

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        token = 0
        for k in range(len(self.planes)):
            bit = int(self.words[k][i // 8]) >> (7 - i % 8) & 1
            before = self._ones_before(k, i)
            token, i = 2 * token + bit, self.zeros[k] + before if bit else i - before
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._ones_before(k, low), self._ones_before(k, high)
            if token >> (len(self.planes) - 1 - k) & 1:
                low, high = self.zeros[k] + a, self.zeros[k] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def find(self, token: int, n: int) -> int:
        """The position of occurrence ``n`` (from 0) of ``token``."""
        low, high = self._range(token, self.size)
        if not 0 <= n < high - low:
            raise IndexError(n)
        i = low + n
        for k in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - k) & 1
            want = i - self.zeros[k] if bit else i
            a, b = 0, self.size - 1  # the last position with ``want`` such bits before it
            while a < b:
                mid = (a + b + 1) // 2
                ones = self._ones_before(k, mid)
                a, b = (mid, b) if (ones if bit else mid - ones) <= want else (a, mid - 1)
            i = a
        return i

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.words[k], count=self.size).astype(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~bit)] = out[:self.zeros[k]]
            before[np.flatnonzero(bit)] = out[self.zeros[k]:] | out.dtype.type(1 << (len(self.planes) - 1 - k))
            out = before
        return out.astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", *,
                      end_id: int = 2, shard: int = SHARD) -> None:
    """Write the ids of every whole text, each with ``end_id``, in order of ``key``.

    NULL text is empty.  NULL keys come first; rows with equal keys follow each
    other in any order.  ``path`` must be new.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, last = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, number, keys, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            whole = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            sizes = [len(x) // 4 for x in ids]
            row = [[part], [number], [whole.size], [keys], [sizes], [whole.planes], [[x.tobytes() for x in whole.ones]]]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=names)

        for batch in batches:
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(batch.schema.types[0]), pa.list_(pa.int32()),
                     pa.list_(pa.binary()), pa.list_(pa.binary())]
            for some in text_slices(batch):
                for k, found in zip(some.column(0).to_pylist(),
                                    encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    keys.append(k), ids.append(found + last)
                    held += len(found) // 4 + 1
                    if held >= shard:
                        yield close()
                        number, keys, ids, held = number + 1, [], [], 0
        if ids:
            yield close()

    kind = docs.schema[key].dataType.simpleString()
    names = ["part", "shard", "n_ids", "doc_ids", "sizes", "planes", "ones"]
    parts = max(docs.sparkSession.sparkContext.defaultParallelism,
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (docs.select(F.col(key), F.col(text)).repartitionByRange(parts, key).sortWithinPartitions(key)
     .mapInArrow(run, f"part int, shard int, n_ids long, doc_ids array<{kind}>, sizes array<int>, "
                      "planes array<binary>, ones array<binary>")
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  One small row per file gives the
    starts.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(files.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                row = {n: batch.column(n)[r] for n in batch.schema.names}
                raw = WaveletMatrix(row["n_ids"].as_py(), row["planes"].as_py(), row["ones"].as_py()).ids().tobytes()
                sizes = np.asarray(row["sizes"].values, np.int64)
                at = np.concatenate(([0], np.cumsum(sizes)))
                for i in range(0, len(sizes), 1000):
                    own = at[i:i + 1001].tolist()
                    yield pa.RecordBatch.from_arrays(
                        [row["doc_ids"].values[i:i + 1000], pa.array([row["part"].as_py()] * (len(own) - 1), pa.int32()),
                         pa.array([row["shard"].as_py()] * (len(own) - 1), pa.int32()), pa.array(own[:-1], pa.int64()),
                         pa.array(sizes[i:i + 1000]),
                         pa.array([raw[4 * a:4 * b] for a, b in zip(own, own[1:])], pa.binary())],
                        names=["doc_id", "part", "shard", "at", "n_tokens", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    rows = files.mapInArrow(run, f"doc_id {kind}, part int, shard int, at long, n_tokens long, ids binary")
    return rows.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    path = path or scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
