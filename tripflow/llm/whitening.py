"""Principal components of stored vectors, and the vectors whitened by them.

The covariance matrix is never built.  A Jacobi-Davidson iteration asks for its
product with a few vectors at a time, and each product is one pass of Spark over
the centred rows.  What the driver holds depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.staging import staged

# Residuals relative to the largest eigenvalue, at the rounding error of a product.
TOLERANCE = 1e-13
INNER_STEPS = 4
# The search space is cut back to the best directions beyond this many times the wanted ones.
SPACE = 5
MAX_ROUNDS = 500
# Partial sums of all tasks meet in this many tasks before the driver adds them up.
SUMMING_TASKS = 8

Product = Callable[[np.ndarray], np.ndarray]


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps for one symmetric system per column, all columns in one product a step."""
    norm = lambda m: np.linalg.norm(m, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    beta = norm(right)
    eta, v, before = beta.copy(), right / safe(beta), np.zeros_like(right)
    cos, sin = (np.ones_like(beta), np.ones_like(beta)), (np.zeros_like(beta), np.zeros_like(beta))
    directions = (np.zeros_like(right), np.zeros_like(right))
    solution = np.zeros_like(right)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        next_beta = norm(image)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        diagonal = cos[1] * alpha - cos[0] * sin[1] * beta
        above, far = sin[1] * alpha + cos[0] * cos[1] * beta, sin[0] * beta
        length = safe(np.hypot(diagonal, next_beta))
        cos, sin = (cos[1], diagonal / length), (sin[1], next_beta / length)
        directions = (directions[1], (v - far * directions[0] - above * directions[1]) / length)
        solution += cos[1] * eta * directions[1]
        eta = -sin[1] * eta
        before, v, beta = v, image / safe(next_beta), next_beta
    return solution


def _new_directions(basis: np.ndarray, found: np.ndarray, room: int, rng: np.random.Generator) -> np.ndarray:
    """At most ``room`` orthonormal directions of ``found`` outside ``basis``; random ones if it has none."""
    for candidates in (found, rng.standard_normal(found.shape)):
        candidates = candidates / np.maximum(np.linalg.norm(candidates, axis=0), 1e-300)
        for _ in range(2):
            candidates = candidates - basis @ (basis.T @ candidates)
        left, size, _ = np.linalg.svd(candidates, full_matrices=False)
        left = left[:, size > 1e-10][:, :room]
        if left.shape[1]:
            left = left - basis @ (basis.T @ left)
            return np.linalg.qr(left)[0]
    return left


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns.  Pairs whose
    residual has reached double precision are locked: they stay in the search
    space and get no more corrections.
    """
    wanted = min(wanted, size)
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((size, wanted)))[0]
    image = product(basis)
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn, image @ turn
        lead, theta = ritz[:, :wanted], values[:wanted]
        residual = ritz_image[:, :wanted] - lead * theta
        unlocked = np.linalg.norm(residual, axis=0) > TOLERANCE * max(theta[0], 1e-300)
        if basis.shape[1] == size or not unlocked.any():
            return theta, lead
        outside = lambda m: m - lead @ (lead.T @ m)
        shift = theta[unlocked]
        corrections = _minres(lambda m: outside(product(outside(m)) - outside(m) * shift), -outside(residual[:, unlocked]), INNER_STEPS)
        if basis.shape[1] + len(shift) > SPACE * wanted and basis.shape[1] > 2 * wanted:
            ritz, ritz_image = ritz[:, : 2 * wanted], ritz_image[:, : 2 * wanted]
        new = _new_directions(ritz, corrections, size - ritz.shape[1], rng)
        basis, image = np.hstack([ritz, new]), np.hstack([ritz_image, product(new)])
    raise RuntimeError(f"{int(unlocked.sum())} eigenvectors have not converged after {MAX_ROUNDS} rounds")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1) if batch.num_rows else values.reshape(0, 0)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of ``vectors``, as one flat array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"x": pa.array([total.ravel()], pa.list_(pa.from_numpy_dtype(total.dtype)))})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [_matrix(batch).sum(axis=0) for batch in batches if batch.num_rows]
        if sums:
            yield pa.record_batch({"x": pa.array([sum(sums)], pa.list_(pa.from_numpy_dtype(sums[0].dtype)))})

    schema = f"x array<{kind}>"
    parts = vectors.select("x").mapInArrow(add, schema).repartition(SUMMING_TASKS).mapInArrow(together, schema).toArrow()
    return np.sum([np.array(row) for row in parts["x"].to_pylist()], axis=0)


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors of whole numbers on their leading principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``x`` (array of long).  Rows where ``x`` is
    null or has a null entry, and rows of another length than most (of equally
    frequent lengths, than the longest), take no part.  Returns one row for each other
    row and component: ``vec_id``; ``component`` (from 1, by falling variance);
    ``n`` (the number of vectors); ``deviation`` (the sum of ``(n * x - S)^2``
    over the dimensions, ``S`` being their totals; null beyond the range of a
    long); ``whitened``; ``explained`` (share of the whole variance) and
    ``identity_error`` (largest entry of the whitened covariance minus the
    identity).  Directions without variance are left out, so a single vector,
    equal vectors or an empty table give no rows.  Rows may repeat; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = vectors.where(F.size("x") > 0).where(F.forall("x", lambda c: c.isNotNull())).select("vec_id", "x")
    stored = staged(whole, "vectors")
    length = stored.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    size, n = length["d"], length["count"]
    stored = stored.where(F.size("x") == size)
    total = _summed(stored, lambda x: x.sum(axis=0), "bigint")
    # Whole numbers are taken off first, so the centred values carry no rounding of large ones.
    base = total // n
    rest = (total - n * base) / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = (x - base) - rest
            return z.T @ (z @ block)

        return _summed(stored, part, "double").reshape(block.shape) / n

    variance = float(_summed(stored, lambda x: np.array([(((x - base) - rest) ** 2).sum()]), "double")[0]) / n
    if variance == 0:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenpairs(covariance_times, size, components)
    varied = values > size * np.finfo(float).eps * values[0]
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max())
    explained = values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            z = (x - base) - rest
            # Whole-number arithmetic is exact unless the sum itself leaves the range.
            deviation = ((n * (x - base) - (total - n * base)) ** 2).sum(axis=1)
            fits = (z**2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * k, n, dtype=np.int64),
                    "deviation": pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                    "whitened": (z @ scaled).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(x) * k, error),
                }
            )

    return stored.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table in steps of 1/64, whitened by its first 32 components.

    Vectors that are null, or hold null or non-finite entries, are dropped.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(64 * c) + 1_000_000)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whitened(table.where(finite).select("vec_id", steps.alias("x")), components=32)
