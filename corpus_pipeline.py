"""Turn raw documents into packed training sequences.

Five stages run one after another, each on what the one before it kept: toxic
documents go, one document of each group of near-duplicates stays, passages
that occurred earlier are cut out, documents with benchmark passages go, and
the rest is packed.  Every stage's result is stored as Parquet, so a run can be
inspected or taken up again at any of them.

A document is a row: ids may be missing or repeated.  Where the order of ids
decides what stays, rows that share an id count as different documents in a
fixed order, and rows without one come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm import contamination, near_duplicates, queries, repeats, toxicity
from caseledger.llm.tables import join_small, store

#: Score from which a document counts as toxic.
TOXIC = 0.7


#: Column with the unique number of a row within a stage.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number each, in the order of their ids.

    Ids that are all there and differ serve as numbers; otherwise the rows are
    sorted, numbered and stored, so that every later step sees the same numbers.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias(ROW))
    if ids.groupBy(ROW).count().where(f"{ROW} IS NULL OR count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    order = [F.col("doc_id").cast("long").asc_nulls_last(), F.xxhash64("text").asc()]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return store(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered documents with their numbers as ids."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents whose number is not a doc_id of the rejected ones."""
    rejected = store(rejected.select(F.col("doc_id").alias(ROW)), "rejected")
    return join_small(rows, rejected, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier learned from ``labels`` finds toxic."""
    rows = _numbered(docs)
    scores = toxicity.score_toxicity(_by_row(rows), queries.toxicity_model(spark, docs, data_dir))
    return _without(rows, scores.where(F.col("score") >= TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near-duplicates."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates.near_duplicates(_by_row(rows)).where(~F.col("kept")))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out what occurred earlier; a document of which nothing is left goes.

    Half a character at a cut goes too, and n_chars is counted anew.
    """
    rows = _numbered(docs)
    cut = repeats.remove_repeats(_by_row(rows), whole_characters=True).where((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    cut = cut.select(F.col("doc_id").alias(ROW), F.col("kept").cast("string").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return join_small(cut, rows.drop("text", "n_chars"), ROW, "inner", rows=rows.count()).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that share a passage of ten words with ``benchmark``."""
    rows = _numbered(docs)
    hits = contamination.benchmark_hits(_by_row(rows), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(rows, hits.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the folder's ``documents``; the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
