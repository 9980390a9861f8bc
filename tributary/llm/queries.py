"""The corpus operators applied to the tables of a data folder, each returning its full result.

Every job is ``job(spark, data_dir)``.  Tokenizer files are read from the
folder ``tokenizers``, by default the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (alignment, bpe, decontaminate, jaccard_join, mixing, neighbours, repetitions, shards,
                           token_counts, token_files, toxicity, url_filter, warc)
from tributary.operators.ordered import with_position

#: Hosts and paths that are decided without a model.
URL_RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A fifth of the documents, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def section_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a token across lines counts where most of it lies."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                     _tokenizer("byte_bpe_50k.tiktoken", tokenizers), "most", ["doc_id"])


def token_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids as Arrow sequences; per document, its place and a checksum read back."""
    index = token_files.write_token_files(_table(spark, data_dir, "documents"),
                                          _tokenizer("word_bpe_49k.json", tokenizers), end_id=2)
    return token_files.read_checksums(index)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of similar documents it belongs to and its number of links."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance and place."""
    return decontaminate.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 with near equal bytes, and its place there."""
    return shards.shard_by_bytes(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_encodings(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers),
                                keep=["doc_id"], digests=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by rule or by the trees trained on the rules."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def deduplicated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives with each payload once; per page, its record read back."""
    headers = warc.resolve_revisits(warc.write_archives(_table(spark, data_dir, "pages")))
    return warc.read_archives(warc.rewrite_archives(headers)).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to", "url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth's labels."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    aligned = alignment.align_documents(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers),
        _tokenizer("piece_bpe_32k.model", tokenizers), keep=["doc_id"])
    return aligned.select("doc_id", *alignment.COUNTS, F.when(F.col("groups") == "", "")
                          .otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document: weights 3, 1, 2 in turn, at most two epochs."""
    docs = _table(spark, data_dir, "documents")
    sources = docs.select("source", F.col("source").isNull().alias("none")).distinct()
    turn = F.pmod(F.col("position") - 1, F.lit(3)).cast("int")
    weights = with_position(sources, ["none", "source"]).select(
        "source", F.get(F.array(*map(F.lit, (3, 1, 2))), turn).alias("weight"))
    return mixing.plan_mix(docs, weights, share=1.5, epochs=2.0).drop("position")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the longest of them, and the text with each run said once, as digests."""
    found = repetitions.collapse_runs(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        "_longest.length", (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
