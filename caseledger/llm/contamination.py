"""Benchmark passages inside training texts, found by winnowed fingerprints.

Of every ten consecutive words, the fingerprint is the least hash of the six
five-word grams in them.  Two texts that share ten words share that choice, so
joining fingerprints finds every text with such a passage; looking up the
windows of those texts then gives its exact extent.  Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.tables import join_small, store

#: Words in a row that count as a copy; a shorter benchmark item counts whole.
SPAN = 10
_GRAM = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def passage_words(text: Column) -> Column:
    """Words of ASCII letters and digits and all other characters, A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _least(values: str, shift: int) -> str:
    """SQL: each value or the one ``shift`` places later, whichever is less."""
    return f"zip_with(slice({values}, 1, size({values}) - {shift}), slice({values}, {shift + 1}, size({values})), (a, b) -> least(a, b))"


def _fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """Rows (key, print), each once, of texts with ``words``; those of fewer than ten words have none."""
    gram = ", ".join(f"words[i + {k}]" for k in range(_GRAM))
    return (
        texts.where(F.size("words") >= SPAN)
        .selectExpr(key, f"transform(sequence(0, size(words) - {_GRAM}), i -> xxhash64({gram})) AS g")
        .selectExpr(key, f"{_least('g', 1)} AS g")
        .selectExpr(key, f"{_least('g', 2)} AS g")
        .selectExpr(key, f"{_least('g', 2)} AS g")  # the least of 6: 1 + 1 + 2 + 2
        .selectExpr(key, "explode(array_distinct(g)) AS print")
    )


def _windows(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """Rows (key, start, length, a, b) of every run of ``lengths`` words; a and b are its hash of 128 bits."""
    runs = [
        f"if(size(words) >= {n}, transform(sequence(0, size(words) - {n}), i -> struct(i AS start, {n} AS length, "
        f"xxhash64(slice(words, i + 1, {n})) AS a, xxhash64({SPAN}, slice(words, i + 1, {n})) AS b)), array())"
        for n in lengths
    ]
    return texts.selectExpr(key, f"inline(concat({', '.join(runs)}))")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the benchmark.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are dropped.  Returns doc_id, n_words, n_hit (words inside any
    shared passage), spans (array of start and length of each shared window,
    in words) and items (distinct item_ids, null ids left out).  Null and empty
    texts have no words and no hits; so has everything for an empty benchmark.
    Rows must differ in doc_id, or they share their hits.

    Only documents that share a fingerprint with the benchmark have all their
    windows looked up, so the work grows with the length of a text, however
    often it repeats itself.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    words = passage_words(F.col("text")).alias("words")
    texts = documents.select("doc_id", words)
    items = benchmark.select("item_id", passage_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = store(items, "items")
    short = items.where(F.size("words") < SPAN)
    lengths = sorted(r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect())  # 1 to 9

    # Every window of the benchmark once, with the items that hold it; a short item is one window.
    windows = _windows(items.where(F.size("words") >= SPAN), "item_id", [SPAN])
    for n in lengths:
        windows = windows.unionByName(_windows(short.where(F.size("words") == n), "item_id", [n]))
    windows = store(windows.groupBy("a", "b").agg(F.collect_set("item_id").alias("items")), "windows")
    size = windows.agg(F.sum(F.size("items") + 1)).first()[0] or 0

    # A shared window of ten words means a shared fingerprint; short items are looked up as they are.
    prints = store(_fingerprints(items, "item_id").select("print").distinct(), "prints")
    suspects = join_small(_fingerprints(texts, "doc_id"), prints, "print", "left_semi").select("doc_id")
    if lengths:
        whole = join_small(_windows(texts, "doc_id", lengths), windows, ["a", "b"], "left_semi", size)
        suspects = suspects.union(whole.select("doc_id"))
    suspects = store(suspects.distinct(), "suspects")

    # Joined before they are split: the other texts are only read.
    shared = _windows(join_small(documents, suspects, "doc_id", "left_semi").select("doc_id", words), "doc_id", [*lengths, SPAN])
    covered = "aggregate(spans, struct(0 AS end, 0 AS n), (a, w) -> struct(greatest(a.end, w.start + w.length) AS end, a.n + greatest(0, w.start + w.length - greatest(a.end, w.start)) AS n), a -> a.n)"
    hits = (
        join_small(shared, windows, ["a", "b"], "inner", size)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .selectExpr("doc_id", f"{covered} AS n_hit", "spans", "items")
    )
    return join_small(texts.select("doc_id", F.size("words").alias("n_words")), store(hits, "hits"), "doc_id").selectExpr(
        "doc_id",
        "CAST(n_words AS long) AS n_words",
        "CAST(coalesce(n_hit, 0) AS long) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
    )
