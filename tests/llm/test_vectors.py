"""Operators on vectors against brute force, on small tables made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseledger.llm import hard_negatives, neighbours, queries, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, part int, slice int, score string, rank string, vector string, n string"
rng = np.random.default_rng(5)


def make_rows(n: int, d: int = 12) -> list[tuple]:
    """Vectors around a few centres, some of them equal, between rows that take no part."""
    centres = rng.standard_normal((5, d))
    x = (centres[rng.integers(0, 5, n)] + 0.7 * rng.standard_normal((n, d))).astype(np.float32)
    x[n // 2 : n // 2 + 40] = x[7]
    rows = [(i, x[i].tolist(), int(rng.integers(0, 4))) for i in range(n)]
    odd = [None, [float("nan")] * d, [float("inf")] + [1.0] * (d - 1), [None] + [1.0] * (d - 1), [1.0] * (d + 1), []]
    return rows + [(20 * (n + i), v, 1) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def rows():
    return make_rows(1500)


def frame(spark, rows):
    """A table with columns named like the operators' own."""
    return spark.createDataFrame([(*r, 1, 2, "a", "b", "c", "d") for r in rows], SCHEMA).repartition(3)


def usable(rows):
    kept = [r for r in rows if r[1] and len(r[1]) == 12 and None not in r[1] and np.isfinite(r[1]).all()]
    return np.array([r[0] for r in kept]), np.array([r[1] for r in kept], dtype=np.float32).astype(float), np.array([-1 if r[2] is None else r[2] for r in kept])


def test_neighbours_are_ranked_and_mostly_found(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 16)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    zero = [(20_000_000, [0.0] * 12, 1)]
    table = frame(spark, rows + zero + rows[:30])
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    ids, x, _ = usable(rows)
    asked = {int(i) for i in ids if i % 20 == 0}
    assert set(found.query_id) == asked and len(found) == 10 * len(asked)
    assert not (found.query_id == found.vec_id).any() and not found.duplicated(["query_id", "vec_id"]).any()
    hits = 0
    for q, near in found.sort_values("rank").groupby("query_id"):
        scores = (x * x[ids == q]).sum(axis=1)
        assert near.score.tolist() == pytest.approx([scores[ids == v][0] for v in near.vec_id], abs=1e-12)
        assert list(zip(-near.score, near.vec_id)) == sorted(zip(-near.score, near.vec_id))
        order = np.lexsort((ids, -scores))
        hits += len({*ids[order[ids[order] != q]][:10].tolist()} & {*near.vec_id.tolist()})
    assert hits >= 0.9 * len(found)


def test_exact_neighbours_break_ties_by_id(spark, rows):
    ids, x, _ = usable(rows)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, vector array<float>")
    found = neighbours.exact_neighbours(table.where("vec_id % 50 = 7"), table, 15, len(ids)).toPandas()
    scores = dict(zip(ids.tolist(), x))
    for q, near in found.sort_values("rank").groupby("query_id"):
        want = sorted((-round(float((scores[int(q)] * v).sum()), 9), i) for i, v in scores.items() if i != q)[:15]
        assert near.vec_id.tolist() == [i for _, i in want]


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 128)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", 8)
    rows = rows + [(3000, [0.5] * 12, None), (3100, [0.0] * 12, 2), (3200, [-0.5] * 12, 9)]
    found = hard_negatives.mine_hard_negatives(frame(spark, rows + rows[100:130]), F.col("vec_id") % 50 == 0, positives=3, negatives=4, easiest=70)
    ids, x, label = usable(rows)
    x = np.floor(256 * x).astype(int)
    ids, x, label = ids[label >= 0], x[label >= 0], label[label >= 0]
    want = set()
    for a in np.flatnonzero(ids % 50 == 0):
        s = x @ x[a]
        order = np.lexsort((ids, -s))
        for p in [i for i in order if label[i] == label[a] and i != a][:3]:
            hard = [i for i in order if label[i] != label[a] and 70 * s[p] <= 100 * s[i] <= 100 * s[p]][:4]
            want |= {tuple(map(int, (ids[a], ids[p], k + 1, ids[i], s[p], s[i]))) for k, i in enumerate(hard)}
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_blocks_of_vectors_are_never_broadcast(spark):
    few = spark.range(10).selectExpr("id AS vec_id", "array(1D, 2D) AS vector")
    blocks = vectors.pack_blocks(vectors.spread(few, 4), F.lit(1))
    pairs = vectors.block_pairs(vectors.pack_blocks(vectors.everywhere(few, 4), F.lit(1)), blocks)
    assert pairs.count() == blocks.count()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_threshold_join_misses_no_pair():
    for spread in (1, 30):  # few heavy dimensions let the index leave others out
        a, b = (np.floor(rng.standard_normal((n, 40)) * np.geomspace(100, 100 / spread, 40)) for n in (20, 500))
        scores = a @ b.T
        for share in (0.999, 0.9, 0.3):
            floors = np.quantile(scores, share, axis=1)
            i, j, s = hard_negatives.pairs_above(a, floors, b)
            assert {*zip(i, j)} == {*zip(*np.nonzero(scores >= floors[:, None]))}
            assert (s == scores[i, j]).all()


def test_whitening_equals_direct_solution(spark, rows):
    found = whitening.whiten(frame(spark, rows + rows[:20]), k=4).toPandas()
    ids, x, _ = usable(rows)
    x = np.floor(256 * x).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    assert len(found) == 4 * (len(ids) + 20) and (found.n == n).all()
    got = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    want = (x - sums / n) @ components / np.sqrt(values)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    deviation = dict(zip(found.vec_id, found.deviation))
    assert all(deviation[i] == ((n * v - sums) ** 2).sum() for i, v in zip(ids, x))
    assert found.explained[:4].tolist() == pytest.approx((values / np.trace(np.cov(fit.T, bias=True))).tolist(), rel=1e-9)
    assert found.identity_error.max() < 1e-9


def test_components_beyond_the_subspace_are_damped(spark, monkeypatch):
    """With many more dimensions than iterated vectors, close eigenvalues are still told apart."""
    monkeypatch.setattr(whitening, "SUBSPACE", 8)
    x = rng.standard_normal((400, 50)) * np.geomspace(3, 2, 50)
    found = whitening.whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), k=3).toPandas()
    values = np.linalg.eigvalsh(cov := np.cov(np.floor(256 * x).T, bias=True))[::-1]
    assert found.explained[:3].tolist() == pytest.approx((values[:3] / np.trace(cov)).tolist(), rel=1e-10)


def test_directions_without_variance_are_left_out(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(line.where("vec_id = 3")).collect() == []


def test_empty_tables_give_no_rows(spark, rows):
    table = frame(spark, rows)
    every = F.lit(True)
    for empty in (table.where("false"), table.where("embedding IS NULL")):
        assert neighbours.nearest_neighbours(empty, every).collect() == []
        assert hard_negatives.mine_hard_negatives(empty, every).collect() == []
        assert whitening.whiten(empty).collect() == []
    assert neighbours.nearest_neighbours(table.where("vec_id = 1"), every).collect() == []
    assert hard_negatives.mine_hard_negatives(table.where("vec_id = 1"), every).collect() == []


def test_queries_read_the_embeddings_table(spark, rows, tmp_path):
    frame(spark, rows[:300]).write.parquet(f"{tmp_path}/embeddings.parquet")
    near = queries.nearest_vectors(spark, str(tmp_path))
    assert near.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert near.count() == 20 * 15
    white = queries.whitened_vectors(spark, str(tmp_path))
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 4 * 300
