"""Removal of passages that an earlier document has, byte for byte.

A byte goes if it lies in a run of ``WINDOW`` bytes that also occurs in a
document with a smaller id.  Finding such runs takes four steps:

1. Each window has an anchor, the 16 bytes with the smallest hash in it.
   Windows next to each other mostly share theirs, so a document becomes a
   short list of (anchor, range of windows).  Equal windows have equal anchors.
2. Anchors are shuffled by hash; those of one document alone are done with.
3. The bytes of the remaining ranges are shuffled by anchor, once for each
   distinct content and task: repeats within a task are settled there.
4. Where the ranges of an anchor differ, a suffix array over them finds the
   equal windows.

The lists of ranges and of spans are written between steps, and the shuffle
files behind them dropped.  Hot passages and copies reach a task once per sending task, not once per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged
from vitalwash.llm.suffixes import WINDOW, rising, same_as_before, sorted_suffixes

ANCHOR = 16
#: Bytes of text after which a task sorts and passes on what it has.
PART = 8 << 20
#: Bytes of ranges sorted at once, unless one anchor has more.
SORTED = 2 << 20
NO_ID = (1 << 63) - 1
RANGES = {"h": "<u8", "doc": "<i8", "sum": "<i8", "at": "<u4", "n": "u1"}
PIECES = {"h": "<u4", "doc": "<i8", "sum": "<i8", "at": "<u4", "n": "<u4", "size": "<u4"}
CODES = {"doc": "<i8", "sum": "<i8", "code": "<i8"}


def anchor_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each range."""
    parts = [_anchor_ranges(text[i:i + (1 << 23) + WINDOW - 1], i) for i in range(0, max(1, len(text) - WINDOW + 1), 1 << 23)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def _anchor_ranges(text: bytes, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(text) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    h, size, factor = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < ANCHOR:
        h = h[:-size] * np.uint64(factor) + h[size:]
        h ^= h >> np.uint64(29)
        size, factor = 2 * size, factor * 0x9E3779B97F4A7C15 % 2**64
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    # The low bits hold the position, so the first of equal hashes is smallest.
    low = (h & ~np.uint64(0xFFFFFF)) | np.arange(len(h), dtype=np.uint64)
    size, width = 1, WINDOW - ANCHOR + 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < width:
        low = np.minimum(low[:size - width], low[width - size:])
    first = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
    count = np.diff(np.append(first, len(low)))
    return h[(low[first] & np.uint64(0xFFFFFF)).astype(np.int64)], first + base, count


def _shared(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash and document, starts of equal hashes, and which of those have several documents."""
    order = np.lexsort((doc, h))
    if not len(order):
        return order, order, np.empty(0, bool)
    h, doc = h[order], doc[order]
    start = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    end = np.append(start[1:], len(h)) - 1
    return order, start, doc[start] != doc[end]


def _by_bucket(columns: dict[str, np.ndarray], bucket: np.ndarray, kind: dict[str, str], **more) -> pa.RecordBatch:
    """One row per bucket, each column as bytes; ``more`` as given for each row."""
    order = np.argsort(bucket, kind="stable")
    ids, start = np.unique(bucket[order], return_index=True)
    ends = np.append(start[1:], len(order))
    data = {"bucket": pa.array(ids.astype(np.int32))}
    for name, dtype in kind.items():
        x = columns[name][order].astype(dtype)
        data[name] = pa.array([x[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())
    for name, make in more.items():
        data[name] = pa.array([make(order[a:b]) for a, b in zip(start, ends)])
    return pa.RecordBatch.from_pydict(data)


def _columns(batch: pa.RecordBatch, kind: dict[str, str], rows: list[int]) -> dict[str, np.ndarray]:
    return {n: np.frombuffer(b"".join(batch.column(n)[i].as_py() for i in rows), t) for n, t in kind.items()}


def _joined(parts: list[dict]) -> dict[str, np.ndarray]:
    return {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}


def _find_ranges(buckets: int):
    """Step 1.  Anchors that a part of the input has in several documents are
    ``known`` at once; of these, two stand for all in the comparison to come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send() -> Iterator[pa.RecordBatch]:
            x = _joined(held)
            order, start, several = _shared(x["h"], x["doc"])
            x = {n: c[order] for n, c in x.items()}
            count = np.diff(np.append(start, len(order)))
            known = np.repeat(several, count)
            stands = ~known
            stands[start], stands[start + count - 1] = True, True
            for mask, flag in ((known, True), (stands, False)):
                if mask.any():
                    part = {n: c[mask] for n, c in x.items()}
                    back = np.lexsort((part["at"], part["doc"]))
                    part = {n: c[back] for n, c in part.items()}
                    yield _by_bucket(part, (part["h"] >> np.uint64(40)) % np.uint64(buckets), RANGES, known=lambda _: flag)

        for batch in batches:
            for doc, total, text in zip(*(batch.column(c) for c in ("__doc", "__sum", "__text"))):
                text = text.as_py()
                h, at, n = anchor_ranges(text)
                held.append({"h": h, "doc": np.full(len(h), doc.as_py()), "sum": np.full(len(h), total.as_py()), "at": at, "n": n})
                size += len(text)
                if size > PART:
                    yield from send()
                    held, size = [], 0
        if held:
            yield from send()
    return run


def _by_document(doc: np.ndarray, total: np.ndarray, code: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Numbers about documents, on their way to be gathered by document."""
    order = np.lexsort((total, doc))
    x = {"doc": doc[order], "sum": total[order], "code": code[order]}
    return _by_bucket(x, (x["sum"].view(np.uint64) ^ x["doc"].view(np.uint64)) % np.uint64(buckets), CODES)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its list of numbers."""
    held = [_columns(batch, CODES, list(range(len(batch)))) for batch in batches if len(batch)]
    if held:
        x = _joined(held)
        order = np.lexsort((x["code"], x["sum"], x["doc"]))
        doc, total, code = (x[n][order] for n in CODES)
        start = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (total[1:] != total[:-1]))))
        lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(doc)).astype(np.int32)), pa.array(code))
        yield pa.RecordBatch.from_arrays([pa.array(doc[start]), pa.array(total[start]), lists], names=["__doc", "__sum", "codes"])


def _keep_shared(buckets: int):
    """Step 2: ranges whose anchor several documents have.  A range is one
    number: position, 24 bits of the hash, length."""
    def send(x: dict[str, np.ndarray]) -> pa.RecordBatch:
        code = x["at"].astype(np.int64) << 30 | (x["h"] >> np.uint64(40)).astype(np.int64) << 6 | x["n"]
        return _by_document(x["doc"], x["sum"], code, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = [], []
        for batch in batches:
            flags = batch.column("known").to_pylist()
            for to, wanted in ((known, True), (held, False)):
                if wanted in flags:
                    to.append(_columns(batch, RANGES, [i for i, f in enumerate(flags) if f == wanted]))
        if known:
            yield send(_joined(known))
        if held:
            x = _joined(held)
            order, start, several = _shared(x["h"], x["doc"])
            chosen = order[np.repeat(several, np.diff(np.append(start, len(order))))]
            if len(chosen):
                yield send({n: c[chosen] for n, c in x.items()})
    return run


def _cut_pieces(buckets: int):
    """Step 3: the bytes of each range, up to where its suffixes can be sorted
    from.  A range that a smaller document of this task has is settled: it goes
    as a piece without bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        held, texts, size, seen = [], [], 0, 0

        def send() -> pa.RecordBatch:
            x = {n: np.array(c, t) for (n, t), c in zip(PIECES.items(), zip(*held))}
            return _by_bucket(x, x["h"] % np.uint32(buckets), PIECES, text=lambda rows: b"".join([texts[i] for i in rows]))

        for batch in batches:
            for doc, total, text, ranges in zip(*(batch.column(c) for c in ("__doc", "__sum", "__text", "codes"))):
                doc, total, text = doc.as_py(), total.as_py(), text.as_py()
                codes = np.unique(np.asarray(ranges.values))
                padded = text + bytes(2 * WINDOW)
                up, _ = rising(np.frombuffer(padded, np.uint8))
                next_up = np.flatnonzero(up)
                at, h, n = codes >> 30, codes >> 6 & 0xFFFFFF, codes & 63
                last = next_up[np.searchsorted(next_up, at + n - 1)]
                for a, b, k, count in zip(at.tolist(), (last + WINDOW).tolist(), h.tolist(), n.tolist()):
                    piece = padded[a:b]
                    first = least.get(piece)
                    if first is None or doc < first:
                        least[piece] = doc
                        seen += len(piece) + 150
                    elif first < doc:
                        piece = b""
                        if texts and not texts[-1] and held[-1][1:3] == (doc, total) and held[-1][3] + held[-1][4] == a:
                            held[-1] = (*held[-1][:4], held[-1][4] + count, 0)
                            continue
                    held.append((k, doc, total, a, count, len(piece)))
                    texts.append(piece)
                    size += len(piece) + 200
                if size > 2 * PART:
                    yield send()
                    held, texts, size = [], [], 0
                if seen > 4 * PART:
                    least, seen = {}, 0
        if held:
            yield send()
    return run


def repeated_windows(pieces: list[bytes], counts: np.ndarray, docs: np.ndarray) -> list[np.ndarray]:
    """For each piece, which of its first ``counts`` windows a smaller document has."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    size = np.array([len(p) for p in pieces])
    base = np.cumsum(size) - size
    wanted, real, owner = np.zeros(len(text), bool), np.zeros(len(text), bool), np.repeat(np.arange(len(pieces)), size)
    place = np.arange(len(text)) - base[owner]
    real[place < counts[owner]] = True
    wanted[place <= size[owner] - WINDOW] = True
    order = sorted_suffixes(text, wanted)
    order = order[real[order]]
    start = np.flatnonzero(~same_as_before(text, order))
    doc = docs[owner[order]]
    lowest = np.repeat(np.minimum.reduceat(doc, start), np.diff(np.append(start, len(order))))
    found = np.zeros(len(text), bool)
    found[order[doc > lowest]] = True
    return [found[b:b + c] for b, c in zip(base.tolist(), counts.tolist())]


def _compare_pieces(buckets: int):
    """Step 4: spans to remove, each with start and end in one number."""
    return lambda batches: _spans(batches, buckets)


def _spans(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    held, texts = [], []
    for batch in batches:
        x = _columns(batch, PIECES, list(range(len(batch))))
        held.append(x)
        for i in range(len(batch)):
            raw, ends = batch.column("text")[i].as_py(), np.cumsum(np.frombuffer(batch.column("size")[i].as_py(), "<u4"))
            texts += [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    if not held:
        return
    x = _joined(held)
    order = np.lexsort((x["doc"], x["h"]))
    h, doc, total, at, n = (x[c][order].astype(np.int64) for c in ("h", "doc", "sum", "at", "n"))
    out: list[tuple] = []  # index, start, end
    group: list[int] = []
    size = 0

    def compare() -> None:
        for i, found in zip(group, repeated_windows([texts[order[i]] for i in group], n[group], doc[group])):
            if found.any():
                edge = np.flatnonzero(np.diff(np.concatenate(([0], found, [0]))))
                out.extend((i, int(at[i] + a), int(at[i] + b - 1 + WINDOW)) for a, b in zip(edge[::2], edge[1::2]))

    bounds = np.concatenate(([0], np.flatnonzero(h[1:] != h[:-1]) + 1, [len(h)])).tolist()
    for low, high in zip(bounds, bounds[1:]):
        least, own = {}, []
        for i in range(low, high):
            piece = texts[order[i]]
            if not piece or least.setdefault(piece, doc[i]) < doc[i]:
                out.append((i, int(at[i]), int(at[i] + n[i] - 1 + WINDOW)))
            else:
                own.append(i)
        if len(least) > 1:
            group += own
            size += sum(len(texts[order[i]]) for i in own)
            if size > SORTED:
                compare()
                group, size = [], 0
    if group:
        compare()
    if out:
        i, a, b = np.array(out, np.int64).T
        yield _by_document(doc[i], total[i], a << 32 | b, buckets)


def merged_spans(codes: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the given spans."""
    out: list[list[int]] = []
    for a, b in zip((codes >> 32).tolist(), (codes & 0xFFFFFFFF).tolist()) if len(codes := np.sort(codes)) else ():
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", *, as_text: bool = False) -> DataFrame:
    """Remove what documents with a smaller key have.

    Adds to the columns of ``docs``: ``kept`` (the remaining bytes of the UTF-8
    text; a cut may fall inside a character; ``as_text`` makes it text without
    such broken characters), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal runs removed).  NULL text is empty, and texts under 50
    bytes stay whole.  Columns of ``docs`` named like the new ones are replaced.  Rows with equal keys do not touch each other; a NULL key
    is larger than all others.  Keys are whole numbers.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    texts = (docs.withColumns({"__doc": F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)), "__text": body}).drop(text)
             .withColumn("__sum", F.xxhash64("__text")))
    bare = texts.select("__doc", "__sum", "__text")
    pairs = "__doc long, __sum long"
    binary = lambda kind: ", ".join(f"{n} binary" for n in kind)
    found, codes, buckets = f"bucket int, {binary(CODES)}", f"{pairs}, codes array<long>", 2 * parts
    ranges = staged(bare.mapInArrow(_find_ranges(buckets), f"bucket int, {binary(RANGES)}, known boolean")
                    .repartition("bucket").mapInArrow(_keep_shared(buckets), found)
                    .repartition("bucket").mapInArrow(_gather, codes))
    spans = staged(bare.join(ranges, ["__doc", "__sum"])
                   .mapInArrow(_cut_pieces(buckets), f"bucket int, {binary(PIECES)}, text binary")
                   .repartition("bucket").mapInArrow(_compare_pieces(buckets), found)
                   .repartition("bucket").mapInArrow(_gather, codes), instead_of=(ranges,)).withColumnRenamed("codes", "__spans")
    joined = texts.join(spans, ["__doc", "__sum"], "left")
    others = [c for c in docs.columns if c not in (text, "kept", "n_bytes", "n_removed", "n_spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found in zip(batch.column("__text"), batch.column("__spans")):
                body, cuts = body.as_py(), merged_spans(np.asarray(found.values)) if found.is_valid else []
                ends = [0, *(b for _, b in cuts)]
                left = [body[a:b] for a, b in zip(ends, [*(a for a, _ in cuts), len(body)])]
                kept = "".join([x.decode("utf-8", "ignore") for x in left]) if as_text else b"".join(left)
                rows.append((kept, len(body), len(body) - sum(map(len, left)), len(cuts)))
            kinds = (pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds))],
                names=[*others, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select(*(f"`{c}`" for c in others)).schema
    for name, kind in (("kept", "string" if as_text else "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(run, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
