"""Raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalwash.llm import corpus
from vitalwash.llm.staging import staged

STAGES = [
    ("quality rules", corpus.keep_good_documents),
    ("SimHash near-dedup", corpus.keep_one_of_near_duplicates),
    ("suffix-array dedup", corpus.remove_repeated_passages),
    ("personal data", corpus.redact_personal_data),
    ("packing", corpus.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is
    written to the shared checkpoint folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
