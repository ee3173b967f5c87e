"""Every text operator against a plain Python version, on small rows made up for the test."""

import base64
import hashlib
import io
import random
import re
import zipfile
from collections import Counter
from itertools import permutations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseledger.llm import contamination, language, language_model, near_duplicates, packing, quality_rules, repeats, sharding, toxicity, web_archives
from caseledger.llm.queries import vocabulary_ranks
from caseledger.llm.shingles import shingle_sets

rng = random.Random(3)
WORDS = [a + b for a in "ka lo mi ru te zo".split() for b in "na pe si tu vo".split()]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long, passage = prose(3000), prose(40)
    near = long.split()
    near[100] = "changed"
    rows = [None, "", " \t\n", "one", "ÀÉ ß 語 x", "a\n\na\nb a b a b a", "z" * 500, long, long, " ".join(near), passage, prose(30) + " " + passage + " " + prose(30)]
    return dict(enumerate(rows + [prose(n) for n in (1, 4, 5, 9, 10, 60, 200)] + ["ka <|endoftext|> lo<|endoftext|>"]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns named like the operators' own."""
    extra = "doc_id long, text string, score string, words string, block int, n string, sequence_id string"
    return spark.createDataFrame([(i, t, "x", None, 1, "y", "z") for i, t in texts.items()], extra).repartition(3)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_packing_places_every_token_once(documents, texts):
    pieces = packing.tokenized_pieces(documents, vocabulary_ranks(), capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).orderBy("sequence_id", "offset").collect()
    ends: Counter = Counter()
    for r in rows:
        assert r["offset"] == ends[r["sequence_id"]] and len(r["ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_exact_complements_leave_no_gap():
    counts = np.zeros(101, np.int64)
    counts[[70, 30, 60, 25, 15, 50, 20]] = [5, 5, 4, 4, 4, 6, 0]
    assert packing.plan_packing(counts)[1] == 12


def test_curve_visits_neighbours_and_shards_are_equal(documents, texts):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = grid[np.argsort(sharding.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()
    rows = sharding.hilbert_shards(documents, "doc_id", ["n", "doc_id"], shards=4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := tokens(t)) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_duplicates.near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_meet_though_unlike_texts_head_their_bands(spark):
    """Each band of a text is headed by a short one made of just the shingles that decide this band."""
    words = [f"w{i}" for i in range(300)]
    windows = [" ".join(words[k : k + 5]) for k in range(296)]
    ranks = np.stack([near_duplicates.signature(s) for s in shingle_sets(pa.array(windows))])
    heads = []
    for band in np.arange(ranks.shape[1]).reshape(near_duplicates.BANDS, -1):
        orders = permutations(windows[k] for k in set(ranks[:, band].argmin(0).tolist()))
        made = (" ".join(order) for order in orders)
        heads.append(next(t for t in made if (near_duplicates.signature(next(iter(shingle_sets(pa.array([t])))))[band] == ranks[:, band].min(0)).all()))
    rows = [*enumerate(heads), (100, " ".join(words)), (101, " ".join(words[:-1])), (102, " ".join(words[1:]))]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100] == found[101] == found[102] == 100


def test_repeats_match_all_strings(documents, texts):
    seen: set[bytes] = set()
    want = {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    rows = repeats.remove_repeats(documents).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == want


@pytest.mark.parametrize("frequent", [2, 3, 6])
def test_frequent_words_give_the_same_repeats(documents, monkeypatch, frequent):
    def removed():
        return {r["doc_id"]: (r["spans"], bytes(r["kept"])) for r in repeats.remove_repeats(documents).collect()}

    compare = repeats._repeated

    def few_places(table):
        most = max(Counter(table["word"].to_pylist()).values())
        assert most < frequent, "all suffixes of a frequent word in one task"
        return compare(table)

    want = removed()
    monkeypatch.setattr(repeats, "COMMON", 2)
    monkeypatch.setattr(repeats, "VARIED", frequent)
    monkeypatch.setattr(repeats, "_repeated", few_places)
    assert removed() == want


def test_cuts_in_whole_characters_leave_valid_text(spark):
    """The second text repeats bytes of the first from the middle of a character on; both are made up for the test."""
    shared = "é" * 70
    rows = [(1, "a" + shared + "b \ufffd"), (2, "\ufffd keep" + "é" * 60 + "\ufffdé" + shared[:20] + "ü")]
    kept = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()
    texts = {r["doc_id"]: bytes(r["kept"]).decode() for r in kept}
    assert texts[2].count("\ufffd") == 2 and texts[2].startswith("\ufffd keep") and texts[2].endswith("ü")
    assert len(texts[2]) < len(rows[1][1])


def test_shards_tell_texts_with_a_long_common_beginning_apart(spark):
    rows = [(i, f"https://www.example.org/a/very/long/path/{i % 40:02d}", i // 40) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, url string, size long")
    assert len(sharding._text_cuts(table, "url")) >= 30
    shards = sharding.hilbert_shards(table, "doc_id", ["url", "size"]).groupBy("shard").agg(F.count_distinct("url").alias("urls")).collect()
    assert len(shards) == 16 and sum(r["urls"] for r in shards) / 16 <= 16  # of 40 each


def test_benchmark_hits_match_all_windows(spark, documents, texts):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    items = {1: texts[10].upper(), 2: "One", 3: None, 4: "", 5: texts[7][100:400], 6: "b a b"}
    windows = {(i, tuple(w[k : k + 10])) for i, t in items.items() if (w := split(t)) for k in range(max(1, len(w) - 9))}
    want = {}
    for i, t in texts.items():
        words, hit, found = split(t), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        want[i] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    rows = contamination.benchmark_hits(documents, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in rows} == want
    assert contamination.benchmark_hits(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_hits_in_repetitive_texts(spark):
    """Made-up texts of one word, and of a passage in a row: every word is hit, at a length that pairs of places could not bear."""
    passage = "one two three four five six seven eight nine ten eleven "
    documents = spark.createDataFrame([(1, "na " * 20_000), (2, passage * 2_000), (3, "na " * 9), (4, "ten eleven one " * 5)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "na " * 500), (2, "na " * 10), (3, passage), (None, passage * 2)], "item_id long, text string")
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in contamination.benchmark_hits(documents, benchmark).collect()}
    assert rows == {1: (20_000, 20_000, [1, 2]), 2: (22_000, 22_000, [3]), 3: (9, 0, []), 4: (15, 0, [])}


def test_text_statistics_and_rules(spark, documents, texts):
    for r in quality_rules.text_statistics(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    rows = [(i, prose(80) if i % 3 else prose(80).replace(" ", " ## "), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    statistics = quality_rules.text_statistics(labelled)
    rules = quality_rules.learn_rules(statistics.join(labelled.select("doc_id", "label"), "doc_id"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(statistics, rules).collect()}
    assert rules and all(kept[i] == bool(label) for i, _, label in rows)
    assert quality_rules.learn_rules(statistics.withColumn("label", F.lit(1))) == []


def test_language_model_counts_words_exactly(documents, texts):
    rows = language_model.language_model_scores(documents.withColumn("learn", F.col("doc_id") != 8)).collect()
    all_ = {i: [*tokens(t), None] for i, t in texts.items()}
    counts = Counter(w for i, t in all_.items() if i != 8 for w in t)
    n = sum(counts.values())
    for r in rows:
        own = all_[r["doc_id"]]
        base = sum(log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert r["base_score"] == pytest.approx(base) and base - 1 < r["score"] <= 0


def test_language_model_prefers_known_word_order(spark):
    words = [f"w{i}" for i in range(500)]
    rows = [(1, " ".join(words), True), (2, " ".join(words), False), (3, " ".join(rng.sample(words, 500)), False)]
    scores = language_model.language_model_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    gain = {r["doc_id"]: r["score"] - r["base_score"] for r in scores.collect()}
    assert gain[2] > 500 and gain[3] < 50


def test_toxicity_and_language_on_held_out_texts(spark):
    """Invented insults and languages; every third row is held out."""
    other = [w[::-1] + "q" for w in WORDS]
    rows = []
    for i in range(600):
        words = [rng.choice(other if i % 2 else WORDS) for _ in range(60)]
        if i % 5 == 0:
            words[7:7] = ["blarghead", "snotwurst"]
        rows.append((i, " ".join(words), int(i % 5 == 0), "odd" if i % 2 else "even"))
    rows += [(1000, None, None, None), (1001, "", None, "odd"), (1002, "12 !", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")
    train = table.where("doc_id % 3 <> 1")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(train)).collect()}
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table, language.fit_languages(train)).collect()}
    held_out = [r for r in rows if r[0] % 3 == 1 and r[0] < 1000]
    assert np.mean([(scores[r[0]] >= 0.7) == bool(r[2]) for r in held_out]) > 0.98
    assert np.mean([found[r[0]] == r[3] for r in held_out]) > 0.98
    assert found[1000] == found[1001] == found[1002] == "und" and scores[1000] == scores[1001] < 0.7
    mixed = spark.createDataFrame([(1, " ".join(WORDS * 8 + other * 8))], "doc_id long, text string")
    assert len(language.identify_languages(mixed, language.fit_languages(train)).first()["languages"]) == 2


def test_trigrams_belong_to_the_text_of_their_middle_letter():
    ((first, counts),) = language._trigrams(["a", "1", "b 2", "abc"], 512)
    assert first == 0 and counts.sum(1).tolist() == [1, 0, 1, 3]


def test_a_text_can_have_every_learned_language():
    trigrams = np.kron(np.eye(5), np.full(20, 0.05)) + 1e-6
    counts = np.stack([np.repeat([9, 9, 9, 9, 0], 20), np.repeat([9, 9, 9, 9, 9], 20), np.repeat([9, 0, 0, 0, 0], 20)])
    assert (language.mixtures(counts, trigrams) > 0.1).sum(1).tolist() == [4, 5, 1]


def test_archives_round_trip(spark, documents, texts, tmp_path):
    pages = documents.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/ü b\n").alias("url"), F.col("text").alias("html"))
    web_archives.write_packages(pages, str(tmp_path / "out"))
    first: dict[str, int] = {}
    for i, t in sorted(texts.items()):
        first.setdefault(t or "", i)
    for r in web_archives.read_packages(spark, str(tmp_path / "out")).collect():
        data, own = (texts[r["page_id"]] or "").encode(), first[texts[r["page_id"]] or ""]
        again = own != r["page_id"]
        assert (r["record_type"], r["refers_to"]) == (("revisit", own) if again else ("response", None))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert again or bytes(r["payload"]) == data


def test_large_archive_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as zip_:
        zip_.comment = b"PK"
        for name in ("a", "b", "c"):
            zip_.writestr(name, name * 50)
        zip_.writestr("packed", "x" * 90, zipfile.ZIP_DEFLATED)
    found = web_archives.members(file, len(file.getvalue()))
    assert {n: file.getvalue()[o : o + size] for n, (o, size) in found.items()} == {n: n.encode() * 50 for n in "abc"}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_pieces(packing.tokenized_pieces(none, vocabulary_ranks())).count() == 0
    assert sharding.hilbert_shards(none, "doc_id", ["doc_id"]).count() == 0
    assert language_model.language_model_scores(none.withColumn("learn", F.lit(True))).count() == 0
    assert toxicity.score_toxicity(documents, toxicity.fit_toxicity(none.withColumn("label", F.lit(1)))).where("score <> 0.5").count() == 0
    assert language.identify_languages(documents, language.fit_languages(none.withColumn("lang", F.lit("x")))).where("lang_pred <> 'und'").count() == 0
