"""A corpus made ready for training: toxic, repeated and leaked documents go, the rest is encoded.

Each stage is ``stage(spark, docs, data_dir)`` and works on all that its
predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import bpe, decontaminate, jaccard_join, toxicity
from tributary.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that compression distance finds toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each group of similar ones."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every remaining document's token ids beside its own columns, in place of the text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, vocabulary, keep=[c for c in docs.columns if c != "text"])


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read by the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
