"""The text-preparation operators applied to the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm import contamination, language, language_model, near_duplicates, neighbours, packing, quality_rules, repeats, sharding, toxicity, web_archives, whitening
from caseledger.llm.tables import store
from caseledger.session import scratch_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _remainder(divisor: int):
    """The documents' split: a checksum of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE rank file of the tokenizer folder (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, data_dir))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Packed pieces of 2,048 tokens at most, with a checksum of their token ids."""
    pieces = packing.tokenized_pieces(documents, vocabulary_ranks())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts along a curve through source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _documents(spark, data_dir).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.hilbert_shards(rows, "doc_id", ["source", "lang", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    train = documents.select("doc_id", "text").where(_remainder(3) != 1)
    return toxicity.fit_toxicity(train.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the third that is held out."""
    documents = _documents(spark, data_dir)
    scores = toxicity.score_toxicity(documents, toxicity_model(spark, documents, data_dir))
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned without the fifth that is held out."""
    documents = _documents(spark, data_dir)
    found = language.identify_languages(documents, language.fit_languages(documents.where(_remainder(5) != 0)))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and which items these are."""
    hits = contamination.benchmark_hits(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, two fixed limits, and the verdict of rules learned from quality labels."""
    statistics = store(quality_rules.text_statistics(_documents(spark, data_dir)), "statistics")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = quality_rules.apply_rules(statistics, quality_rules.learn_rules(statistics.join(labels, "doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred earlier."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned without the tenth that is held out."""
    scores = language_model.language_model_scores(_documents(spark, data_dir).select("doc_id", "text", (_remainder(10) != 0).alias("learn")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it stands in web archives written from the table and read back."""
    path = scratch_dir(spark, "packages")
    web_archives.write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return web_archives.read_packages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along its table's four leading components."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), k=4)
