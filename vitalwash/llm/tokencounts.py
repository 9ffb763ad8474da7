"""Token counts of the sections of a text, from one encoding of the whole.

Encoding sections by themselves gives other tokens at their borders than the
text has in training.  Here the whole text is encoded once with character
offsets, and the token spans are joined with the section spans.  A token that
crosses a border goes to one section by the given rule:

``first``  the section of its first character,
``last``   the section of its last character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.tokens import text_encoder, tokenizer_file


def line_starts(text: str) -> list[int]:
    """Sections are lines, each with its line end."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def section_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", *,
                   starts: Callable[[str], list[int]] = line_starts, rule: str = "first") -> DataFrame:
    """Count the tokens of each section.

    ``starts`` gives the first characters of a text's sections, ascending from
    0; sections do not overlap and leave nothing out.  Returns one row per
    section: ``key, section`` (from 0), ``start, end`` (code points, end
    exclusive), ``n_tokens``, and ``n_crossing``, those of them that reach into
    another section.  Counts add up to the tokens of the whole text.  NULL and
    empty texts have one empty section.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, True)
        for batch in batches:
            for i in range(0, len(batch), 128):
                part = batch.slice(i, 128)
                texts, row, columns = [t or "" for t in part.column(1).to_pylist()], [], []
                for k, (t, (_, spans)) in enumerate(zip(texts, encoder.encode(texts))):
                    first = np.asarray(starts(t))
                    n = len(first)
                    a = np.searchsorted(first, spans[:, 0], "right") - 1
                    b = np.searchsorted(first, np.maximum(spans[:, 1] - 1, spans[:, 0]), "right") - 1
                    own = a if rule == "first" else b
                    row += [k] * n
                    columns.append((np.arange(n), first, np.append(first[1:], len(t)),
                                    np.bincount(own, minlength=n), np.bincount(own[a != b], minlength=n)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())),
                     *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns))],
                    names=["id", "section", "start", "end", "n_tokens", "n_crossing"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"id {kind}, section long, start long, end long, n_tokens long, n_crossing long")
    return found.withColumnRenamed("id", key)


def document_section_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer or tokenizer_file("byte_bpe_50k.json"))
