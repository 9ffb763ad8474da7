"""Ranked lexical search: the documents that score highest for each item.

A document is a vector of impacts, one per term it shares with the items: how
much the term adds to the score.  An item's score is the sum of the impacts of
its terms, an inner product.  Each task sorts its documents by the length of
their vectors and goes through them in buckets.  By the Cauchy-Schwarz
inequality a bucket of short vectors cannot beat the best documents found so
far, and is skipped.  Inside a bucket, the impacts of an item's few rarest terms
and the length of what remains bound the score again.  What is left is scored
exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged
from vitalwash.llm.topk import best_per_group, ranked

#: Items searched for in one pass over the documents, documents per bucket, and rarest terms that the bound uses.
BLOCK = 256
BUCKET = 512
FOCUS = 8

# Terms are runs of letters, digits and non-ASCII characters; A-Z become a-z.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_TO_TERMS).split() if text else []


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and which of the vocabulary it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, which, often = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                n.append(len(words))
                which.append(list(found))
                often.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(which, pa.list_(pa.int32())),
                 pa.array(often, pa.list_(pa.int64()))], names=["id", "n", "term", "tf"])
    return run


class _Postings:
    """For every term, the items that have it."""

    def __init__(self, pairs: Sequence[tuple[int, int]], terms: int, items: int):
        term, item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.start, self.item, self.items = np.searchsorted(term, np.arange(terms + 1)), item, items

    def add_up(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Sum the values of each row over the terms of each item."""
        count = self.start[term + 1] - self.start[term]
        entry = np.repeat(np.arange(len(term)), count)
        place = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count - self.start[term], count)
        out = np.zeros(rows * self.items, value.dtype)
        np.add.at(out, row[entry] * self.items + self.item[place], value[entry])
        return out.reshape(rows, self.items)


class ItemSearch:
    """Finds the best documents of a block of items.

    ``wanted``: the terms of each item; ``weight``: each term's weight;
    ``documents`` and ``length``: how many documents have terms, and how many
    terms they have together.
    """

    def __init__(self, wanted: Sequence[Sequence[int]], weight: np.ndarray, documents: int, length: int, k: int):
        self.weight, self.documents, self.length, self.k = weight, documents, length, k
        rare, rest = [], []
        for item, found in enumerate(wanted):
            by = sorted(found, key=lambda t: (-weight[t], t))
            rare += [(t, item) for t in by[:FOCUS]]
            rest += [(t, item) for t in by[FOCUS:]]
        sizes = np.array([len(found) for found in wanted], float)
        self.norm, self.rest_norm = np.sqrt(sizes), np.sqrt(np.maximum(0, sizes - FOCUS))
        self.rare, self.rest = (_Postings(p, len(weight), len(wanted)) for p in (rare, rest))
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))
        #: The score that a document must reach to be among an item's best.
        self.floor = np.ones(len(wanted), np.int64)

    def add(self, ids: np.ndarray, n: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Search documents ``ids`` of ``n`` terms each, whose rows have ``term`` ``tf`` times."""
        m = 50 + 50 * n * self.documents // self.length
        impact = self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        norm = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(ids)))
        order = np.argsort(-norm, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by = np.argsort(place[row], kind="stable")
        row, term, impact = place[row][by], term[by], impact[by]
        for low in range(0, len(ids), BUCKET):
            some = order[low:low + BUCKET]
            if not (norm[some[0]] * self.norm * (1 + 1e-9) >= self.floor).any():
                break  # all further vectors are shorter still
            a, b = np.searchsorted(row, (low, low + len(some)))
            self._bucket(ids[some], norm[some], row[a:b] - low, term[a:b], impact[a:b])

    def _bucket(self, ids: np.ndarray, norm: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        score = self.rare.add_up(row, term, impact, len(ids))
        seen = self.rare.add_up(row, term, impact.astype(float) ** 2, len(ids))
        left = np.sqrt(np.maximum(0, norm[:, None] ** 2 * (1 + 1e-9) - seen))
        possible = (score + left * self.rest_norm) * (1 + 1e-9) >= self.floor
        keep = possible.any(1)
        place = np.cumsum(keep) - 1
        entry = keep[row]
        score = score[keep] + self.rest.add_up(place[row[entry]], term[entry], impact[entry], int(keep.sum()))
        doc, item = np.nonzero(possible[keep] & (score >= self.floor))
        if not len(doc):
            return
        self.item, self.doc = np.append(self.item, item), np.append(self.doc, ids[keep][doc])
        self.score = np.append(self.score, score[doc, item])
        best = best_per_group(self.item, self.score, self.doc, self.k)
        self.item, self.doc, self.score = self.item[best], self.doc[best], self.score[best]
        last = np.flatnonzero(np.append(self.item[1:] != self.item[:-1], True))
        full = last[np.diff(np.append(-1, last)) == self.k]
        self.floor[self.item[full]] = self.score[full]


def ranked_documents(items: DataFrame, docs: DataFrame, *, item: str = "item_id", key: str = "doc_id",
                     text: str = "text", k: int = 50, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item, rank`` (from
    1), ``key`` and ``score``, above 0; ties go to the smaller key.

    The score is a saturating term frequency, softened for long documents,
    times a weight that falls with the number of documents having the term; all
    steps but the weight's logarithm are in integers, rounded down.  An item's
    terms count once each.  Rows of one item id are one item with the terms of
    all; a NULL or empty text has no terms.  Documents without a key take part
    in the counts, but are not found.  Repeated documents are found each.

    Items are searched in blocks, each with one pass over the documents; only a
    block's terms and their counts pass through the driver.
    """
    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t.as_py()))) for t in batch.column(1)]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([t for f in found for t in f], pa.binary())],
                names=["item", "term"])

    item_type, key_type = items.schema[item].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    wanted = staged(items.select(F.col(item).alias("item"), F.col(text).cast("binary"))
                    .mapInArrow(item_terms, f"item {item_type}, term binary").distinct())
    blocks = max(1, -(-wanted.select("item").distinct().count() // block))
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary"))
    found = None
    for i in range(blocks):
        table = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).toArrow()
        kind, part = table.schema.field("item").type, table.to_pydict()
        vocabulary = {t: j for j, t in enumerate(sorted(set(part["term"])))}
        names = sorted(set(part["item"]), key=lambda v: (v is None, v))
        places = {name: j for j, name in enumerate(names)}
        sought: list[list[int]] = [[] for _ in names]
        for name, term in zip(part["item"], part["term"]):
            sought[places[name]].append(vocabulary[term])
        counts = staged(texts.mapInArrow(_count_terms(vocabulary),
                                         f"id {key_type}, n long, term array<int>, tf array<long>"))
        documents, length = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = np.zeros(len(vocabulary), np.int64)
        seen = counts.select(F.explode("term").alias("t")).groupBy("t").count().toArrow()
        having[np.asarray(seen["t"])] = np.asarray(seen["count"])
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)

        def search(batches: Iterator[pa.RecordBatch], sought=sought, weight=weight, documents=documents, length=length,
                   names=names, kind=kind) -> Iterator[pa.RecordBatch]:
            best = ItemSearch(sought, weight, documents, length, k)
            for batch in batches:
                n, which = np.asarray(batch["n"]), batch["term"]
                row = np.repeat(np.arange(len(batch)), np.asarray(which.value_lengths()))
                best.add(np.asarray(batch["id"]), n, row, np.asarray(which.flatten()), np.asarray(batch["tf"].flatten()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[j] for j in best.item], kind), pa.array(best.doc), pa.array(best.score)],
                names=[item, key, "score"])

        if documents and names:
            some = staged(counts.where("id is not null and size(term) > 0").mapInArrow(
                search, f"`{item}` {item_type}, `{key}` {key_type}, score long"), instead_of=(counts,))
            found = some if found is None else found.unionByName(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"`{item}` {item_type}, `{key}` {key_type}, score long")
    return ranked(found, item, [F.desc("score"), F.col(key)], k, spread=key).select(item, "rank", key, "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/benchmark.parquet"),
                            spark.read.parquet(f"{data_dir}/documents.parquet"))
