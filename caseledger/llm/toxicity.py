"""Toxicity scores from a character n-gram classifier with naive Bayes features.

Each n-gram's presence counts as its log-count ratio between toxic and other
labelled texts; a logistic regression then learns how much each ratio weighs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.ngrams import character_buffers, ngram_buckets
from caseledger.llm.shingles import text_slices
from caseledger.llm.tables import frees_memory, store

SIZES = (3, 4, 5)
BITS = 18
#: Characters looked at together; a longer text's n-grams count once for each such stretch when ratios are learned.
BUFFER = 250_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each kept n-gram bucket (``buckets`` ascending) and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _present_by_buffer(texts: pa.Array, kept: np.ndarray | None) -> Iterator[np.ndarray]:
    """Distinct pairs of row and feature in each buffer of texts, as one number.

    Features are buckets, or places in ``kept``.
    """
    place = np.full(1 << BITS, -1, np.int64)
    if kept is None:
        place[:] = np.arange(1 << BITS)
    else:
        place[kept] = np.arange(len(kept))
    for codes, owner in character_buffers((t.as_py() for t in texts), characters=BUFFER):
        pairs = []
        for n in SIZES:
            feature = place[ngram_buckets(codes, n, BITS)]
            hit = np.flatnonzero(feature >= 0)
            pairs.append((owner[hit] << BITS) + feature[hit])
        yield np.unique(np.concatenate(pairs))


def _present(texts: pa.Array, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and kept feature."""
    pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *_present_by_buffer(texts, kept)]))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def fit_toxicity(labelled: DataFrame, sample: int = 20_000, features: int = 4096) -> ToxicityModel:
    """Learn from rows with doc_id, text and label (1 toxic, 0 not; others are left out).

    About ``sample`` rows at most are used, picked by a hash of doc_id, and the
    ``features`` n-grams whose ratio is best supported.  Without rows of both
    labels, every text scores the share of toxic labels (0.5 without any).
    """
    labelled = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    n = labelled.select("label").count()
    if n > sample:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * sample / n))
    rows = store(labelled.select("text", "label"), "labelled").repartition(24)  # few files, much work
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        share = 0.5 if not sizes else min(0.999, max(0.001, float(next(iter(sizes)))))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for pairs in _present_by_buffer(batch["text"], None):
                label, feature = labels[pairs >> BITS], pairs & ((1 << BITS) - 1)
                for k in (0, 1):
                    both[k] += np.bincount(feature[label == k], minlength=1 << BITS)
        used = np.flatnonzero(both.sum(0))
        yield pa.record_batch([pa.array(used), pa.array(both[0, used]), pa.array(both[1, used])], names=["feature", "clean", "toxic"])

    clean, toxic = F.sum("clean") + 1.0, F.sum("toxic") + 1.0
    ratio = F.log(toxic / clean) - F.log(F.lit((sizes[1] + 2.0) / (sizes[0] + 2.0)))
    best = (
        rows.mapInArrow(count, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / clean + 1 / toxic)).alias("support"))
        .orderBy(F.desc("support"), "feature")
        .limit(features)
        .collect()
    )
    best.sort(key=lambda r: r["feature"])
    buckets = np.array([r["feature"] for r in best], np.int64)
    ratios = np.array([r["ratio"] for r in best])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, feature = _present(batch["text"], buckets)
            lists = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.record_batch([pa.array(lists, pa.list_(pa.int32())), batch["label"].cast(pa.float64())], names=["present", "label"])

    as_vector = F.udf(lambda present: Vectors.sparse(len(ratios), present, ratios[present]), VectorUDT())
    train = store(rows.mapInArrow(vectors, "present array<int>, label double"), "features")
    train = train.select("label", as_vector("present").alias("features"))
    fitted = LogisticRegression(regParam=0.00002, standardization=False, maxIter=60).fit(train)
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: likelier toxic) of every whole text.

    Null and empty texts score by the bias alone.  Other columns are dropped.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            totals = [np.zeros(0)]
            for _, part in text_slices(batch["text"], 1_000_000):
                row, feature = _present(part, model.buckets)
                totals.append(np.bincount(row, model.weights[feature], len(part)))
            total = model.bias + np.concatenate(totals)
            yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
