"""Whitening of vectors along their leading principal components.

The components come from subspace iteration: a Chebyshev polynomial of the
covariance, applied by one pass over the vectors for each degree, damps all
directions but the leading ones; an orthogonal basis and the small eigenproblem
within it then give the components.  This repeats until the residuals show that
they are exact.  Only matrices as small as the vectors' length reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.tables import frees_memory, store
from caseledger.llm.vectors import complete_vectors

#: Vectors that are iterated at once; those beyond the wanted components speed up the damping.
SUBSPACE = 32
#: Passes over the data before the basis is made orthogonal again.
DEGREE = 8
#: Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
ROUNDS = 60


@dataclass
class Covariance:
    """The covariance of stored blocks of whole-number vectors, applied by passes over them."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    def _summed(self, work, rows: int, columns: int) -> np.ndarray:
        """The sum over all blocks of a small matrix that ``work`` makes of a block's centred vectors.

        Each task adds up its own blocks; Spark adds up the tasks' matrices row by row.
        """
        n, sums = self.n, self.sums

        @frees_memory
        def add(batches):
            total = np.zeros((rows, columns))
            for batch in batches:
                for block in batch["vectors"]:
                    x = np.frombuffer(block.as_py(), dtype=np.int64).reshape(-1, len(sums))
                    total += work((n * x - sums) / n)
            yield pa.record_batch([pa.array(np.arange(rows, dtype=np.int32)), *[pa.array(c) for c in total.T]], ["i", *[f"c{j}" for j in range(columns)]])

        schema = "i int, " + ", ".join(f"c{j} double" for j in range(columns))
        parts = self.blocks.select("vectors").mapInArrow(add, schema)
        found = parts.groupBy("i").agg(*[F.sum(f"c{j}").alias(f"c{j}") for j in range(columns)]).toArrow()
        total = np.zeros((rows, columns))
        total[found["i"].to_numpy()] = np.column_stack([found[f"c{j}"].to_numpy() for j in range(columns)])
        return total

    def times(self, q: np.ndarray) -> np.ndarray:
        """The covariance times ``q``."""
        return self._summed(lambda x: x.T @ (x @ q), *q.shape) / self.n

    def trace(self) -> float:
        return float(self._summed(lambda x: np.array([[np.square(x).sum()]]), 1, 1)[0, 0]) / self.n

    def within(self, projection: np.ndarray) -> np.ndarray:
        """Covariance of the vectors after ``projection``."""
        k = projection.shape[1]
        return self._summed(lambda x: (y := x @ projection).T @ y, k, k) / self.n


def leading_components(covariance: Covariance, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of the ``k`` largest eigenvalues, falling.

    Each round filters the basis by a Chebyshev polynomial that stays small
    between zero and the least eigenvalue found, and ends when every component's
    residual is below ``TOLERANCE`` or, at the limit of double precision,
    no longer falls.
    """
    d = len(covariance.sums)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, min(d, max(SUBSPACE, 2 * k)))))[0]
    best, stalled = np.inf, 0
    for _ in range(ROUNDS):
        vq = covariance.times(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq[:, :k] - q[:, :k] * values[:k], axis=0).max() / max(values[0], 1e-300)
        stalled = 0 if residual < best / 2 else stalled + 1
        best = min(best, residual)
        if residual <= TOLERANCE or q.shape[1] == d or best < 1e-11 and stalled >= 2:
            return np.maximum(values[:k], 0), q[:, :k]
        low = max(values[-1], 0)
        if low <= 1e-15 * values[0]:  # the basis holds every direction that varies
            q = np.linalg.qr(vq)[0]
            continue
        half = low / 2
        scale = half / (values[0] - half)  # keeps the filtered vectors near length one
        before, now, last = q, (vq - half * q) * (scale / half), scale
        for _ in range(DEGREE - 1):
            scale_next = 1 / (2 / scale - last)
            before, now = now, 2 * (scale_next / half) * (covariance.times(now) - half * now) - last * scale_next * before
            last = scale_next
        q = np.linalg.qr(now)[0]
    raise RuntimeError(f"components not exact after {ROUNDS} rounds: residual {best:.1e}")


@frees_memory
def _to_blocks(batches):
    for batch in batches:
        if len(batch):
            yield pa.record_batch({"vectors": [batch["x"].flatten().to_numpy().astype(np.int64).tobytes()]})


def whiten(vectors: DataFrame, k: int = 4, steps: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector along the ``k`` leading components, scaled to unit variance.

    Components are counted in steps of 1/``steps``, rounded down.  The
    covariance is that of the distinct rounded vectors, so copies don't weigh
    more.  Returns for each row and component: the id, component (from 1), n
    (distinct vectors), deviation (squared distance from the mean times n²,
    exact; null if it doesn't fit a long), whitened, explained (the component's
    share of all variance) and identity_error (how far the whitened vectors'
    covariance is from the identity at most).

    Vectors that are missing, of another length than most, or hold a missing or
    non-finite component take no part.  Repeated rows are returned repeated.
    Along a direction without variance nothing can be scaled, so such
    components are left out: one distinct vector, or none, gives no rows.
    """
    spark = vectors.sparkSession
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(key).cast("long"), F.transform(vector, lambda c: c.cast("double")).alias("x"))
    rows = complete_vectors(rows, "x").withColumn("x", F.transform("x", lambda c: F.floor(c * steps)))
    blocks = store(rows.select("x").distinct().mapInArrow(_to_blocks, "vectors binary"), "distinct-vectors")
    length = rows.select(F.size("x")).first()
    if not length:
        return spark.createDataFrame([], schema)
    n, sums = _count_and_sums(blocks, length[0])
    covariance = Covariance(blocks, n, sums)
    trace = covariance.trace()
    if not trace:
        return spark.createDataFrame([], schema)
    values, components = leading_components(covariance, min(k, length[0]))
    varies = values > 1e-12 * trace
    values, projection = values[varies], components[:, varies] / np.sqrt(values[varies])
    error = float(np.abs(covariance.within(projection) - np.eye(len(values))).max())

    @frees_memory
    def project(batches):
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            far = n * x - sums
            fits = np.square(far.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            m = len(values)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch[key].to_numpy(), m)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(batch) * m, n)), pa.array(np.repeat(np.square(far).sum(axis=1), m), mask=np.repeat(~fits, m)),
                pa.array((far / n @ projection).ravel()), pa.array(np.tile(values / trace, len(batch))), pa.array(np.full(len(batch) * m, error)),
            ], [f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(project, schema)


def _count_and_sums(blocks: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """Number of vectors in the blocks, and their exact sum in each dimension."""

    @frees_memory
    def add(batches):
        total = np.zeros(length + 1, dtype=np.int64)
        for batch in batches:
            for block in batch["vectors"]:
                x = np.frombuffer(block.as_py(), dtype=np.int64).reshape(-1, length)
                total += np.r_[len(x), x.sum(axis=0)]
        yield pa.record_batch({"i": np.arange(length + 1, dtype=np.int32), "total": total})

    found = dict(blocks.mapInArrow(add, "i int, total long").groupBy("i").sum("total").collect())
    return found.get(0, 0), np.array([found.get(i + 1, 0) for i in range(length)], dtype=np.int64)
