"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random
from collections import Counter

import corpus_pipeline
import pytest

rng = random.Random(5)


def prose() -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(60))


A, B, C, D, E = (prose() for _ in range(5))
ROWS = [(None, A), (None, B), (None, B), (7, C), (7, D), (7, D), (8, E), (9, E)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, len(t), "x") for i, t in ROWS], "doc_id long, text string, n_chars long, source string")


def rows(df) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_one_of_each_group_of_copies_stays(spark, docs):
    assert rows(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == Counter([(None, A), (None, B), (7, C), (7, D), (8, E)])


def test_cutting_repeats_keeps_every_other_row_once(spark, docs):
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns
    assert rows(cut) == Counter([(None, A), (None, B), (7, C), (7, D), (8, E)])


def test_benchmark_passages_are_found_without_ids(spark, docs, tmp_path):
    spark.createDataFrame([(1, B), (2, C)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert rows(left) == Counter([(None, A), (7, D), (7, D), (8, E), (9, E)])


def test_toxic_documents_go_without_ids(spark, tmp_path):
    """The insult is made up for the test."""
    texts = [prose() + " blarghead" * (i % 2) for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    added = [(None, prose() + " blarghead"), (None, A), (4, prose() + " blarghead")]
    left = rows(corpus_pipeline.drop_toxic(spark, spark.createDataFrame([*enumerate(texts), *added], "doc_id long, text string"), str(tmp_path)))
    assert left[added[1]] == 1 and not left[added[0]] and not left[added[2]] and left[4, texts[4]] == 1


def test_replacement_characters_of_a_text_survive_a_cut(spark):
    """The mark stands in the text itself, before and after a passage that repeats; made up for the test."""
    table = spark.createDataFrame([(1, A, 0, "x"), (2, f"keep \ufffd this {A} and \ufffd that", 0, "x")], "doc_id long, text string, n_chars long, source string")
    left = {r["doc_id"]: r for r in corpus_pipeline.cut_repeats(spark, table, "").collect()}
    assert left[2]["text"] == "keep \ufffd this  and \ufffd that" and left[2]["n_chars"] == len(left[2]["text"])
