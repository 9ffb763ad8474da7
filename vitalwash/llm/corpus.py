"""Stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns they came with; the last one returns token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.packing import pack_pieces, token_pieces
from vitalwash.llm.pii import personal_data, redact
from vitalwash.llm.quality import judge, learned_cutoffs, text_signals
from vitalwash.llm.repeats import remove_repeats
from vitalwash.llm.simhash import simhash_groups
from vitalwash.llm.staging import staged
from vitalwash.llm.tokens import tokenizer_file


def _apart(docs: DataFrame) -> DataFrame:
    """Key and text, with all columns as they came in one more, so that none clashes with a stage's own."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__whole"))


def _with_text(found: DataFrame, text, columns: list[str]) -> DataFrame:
    """The columns as they came, with a new text, and its length where documents carry one."""
    changed = {"text": text}
    if "n_chars" in columns:
        changed["n_chars"] = F.length(text).cast(found.schema["__whole"].dataType["n_chars"].dataType)
    return found.select(*(changed.get(c, F.col(f"__whole.`{c}`")).alias(c) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.  NULL and empty texts have no
    words and go; repeated rows share one verdict."""
    rows = docs.withColumn("__key", F.struct("doc_id", "lang", F.xxhash64("text").alias("text")))
    signals = staged(text_signals(rows.select("__key", "doc_id", "lang", "text")).drop("text"))
    cutoffs = learned_cutoffs(signals, spark.read.parquet(f"{data_dir}/labels.parquet"))
    kept = judge(signals, cutoffs).where("kept").select("__key")
    return rows.join(kept, "__key", "left_semi").drop("__key")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group, once.  NULL
    and empty texts are alike; of repeated rows one stays."""
    rows = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    first = simhash_groups(rows, "__key").where("__key = component_id").select("__key").distinct()
    return rows.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have.

    Characters cut in two go as a whole, and so do documents of which no word is
    left; texts without such a passage stay as they are, NULL ones too.
    """
    found = remove_repeats(_apart(docs), as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("__whole.text"))
    return _with_text(found.where(r"n_removed = 0 OR kept RLIKE '\\S'"), text, docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind.  NULL texts stay NULL, and
    repeated rows are all kept."""
    return _with_text(redact(personal_data(_apart(docs))), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with the training sequence and offset that each one goes to.
    NULL and empty texts give their end id; repeated rows are all packed."""
    return pack_pieces(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")), per_task=20_000)
