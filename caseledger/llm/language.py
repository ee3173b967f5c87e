"""Languages of a text as a mixture, found by expectation-maximisation.

Character trigram frequencies are learned per language.  A text's trigrams are
then explained by a mixture of these languages, and its set of languages is
the one with the best likelihood less a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.ngrams import character_buffers, ngram_buckets

BITS = 12
#: Code points below 128: letters stay, all else is a space.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and each one's trigram probabilities."""

    languages: list[str]
    trigrams: np.ndarray


def _trigrams(texts, rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and trigram counts (rows x buckets) of each buffer of texts."""
    for codes, owner in character_buffers(texts, rows=rows):
        codes, owner = np.append(np.uint32(32), codes), np.append(owner[0], owner)  # a gap before the first text too
        codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
        used = np.flatnonzero(codes[1:-1] != 32)
        first = int(owner[0])
        cells = (owner[used + 1] - first) * (1 << BITS) + ngram_buckets(codes, 3, BITS)[used]
        n = int(owner[-1]) - first + 1
        yield first, np.bincount(cells, minlength=n << BITS).reshape(n, -1)


def fit_languages(documents: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Learn from text and lang; rows without either are left out.

    About ``per_language`` rows at most are used of each language, picked by a
    hash of the text, so a rare language is learned from all its rows.
    """
    known = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return LanguageModel([], np.zeros((0, 1 << BITS)))
    shares = documents.sparkSession.createDataFrame([(k, min(1.0, per_language / n)) for k, n in sizes.items()], "lang string, share double")
    picked = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, counts in _trigrams(batch["text"].to_pylist(), 512):
                own = langs[first : first + len(counts)]
                for lang in set(own):
                    total[lang] = total.get(lang, 0) + counts[own == lang].sum(0)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], names=["lang", "bucket", "n"])

    languages = sorted(sizes)
    table = np.full((len(languages), 1 << BITS), 0.5)
    for r in picked.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect():
        table[languages.index(r["lang"]), r["bucket"]] += r["n"]
    return LanguageModel(languages, table / table.sum(1, keepdims=True))


def mixtures(counts: np.ndarray, trigrams: np.ndarray, steps: int = 8, penalty: float = 3.0) -> np.ndarray:
    """Share of each language (columns) in each row of trigram counts."""
    counts, p = counts.astype(np.float32), trigrams.astype(np.float32)
    n = np.maximum(counts.sum(1, keepdims=True), 1)

    def improve(share: np.ndarray, steps: int) -> np.ndarray:
        for _ in range(steps):
            share = share * ((counts / np.maximum(share @ p, 1e-12)) @ p.T) / n
            share = share / np.maximum(share.sum(1, keepdims=True), 1e-12)
        return share

    full = improve(np.full((len(counts), len(p)), 1 / len(p), np.float32), steps)
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    best, result = np.full(len(counts), -np.inf), full
    for k in range(1, len(p) + 1):
        share = np.where(rank < k, full + 1e-6, 0).astype(np.float32)
        share /= share.sum(1, keepdims=True)
        if k > 1:
            share = improve(share, 2)
        value = (counts * np.log(np.maximum(share @ p, 1e-12))).sum(1) - penalty * k * np.log(n[:, 0] + 1)
        result = np.where((value > best)[:, None], share, result)
        best = np.maximum(best, value)
    return result


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every whole text, most used first, with their shares.

    Returns doc_id, lang_pred, score (its share) and languages (array of lang
    and share).  A text that is null or has no letter, or any text if no
    language was learned, gives ``und`` with score 0 and no languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            total = np.zeros((batch.num_rows, len(model.languages)))
            weight = np.zeros((batch.num_rows, 1))
            if model.languages:
                for first, counts in _trigrams(batch["text"].to_pylist(), 512):
                    n = counts.sum(1, keepdims=True)  # a text over several buffers: their mean by length
                    total[first : first + len(counts)] += n * mixtures(counts, model.trigrams)
                    weight[first : first + len(counts)] += n
            total /= np.maximum(weight, 1)
            known = batch["letters"].to_numpy(zero_copy_only=False) & (weight[:, 0] > 0)
            order = np.argsort(-total, 1, kind="stable")
            found = [[{"lang": model.languages[k], "share": float(x[k])} for k in o if x[k] > 0] if ok else [] for x, o, ok in zip(total, order, known, strict=True)]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array([f[0]["lang"] if f else "und" for f in found]),
                    pa.array([min(1.0, f[0]["share"]) if f else 0.0 for f in found]),
                    pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                ],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return documents.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(identify, schema)
