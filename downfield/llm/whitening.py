"""Principal components and whitening of vectors by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Everything it is needed for is a product
XᵀXQ of the centred vectors with a narrow block of directions, which one pass over
the data gives. A Chebyshev polynomial of the covariance, built from such passes
by its three-term recurrence, damps all directions below the smallest Ritz value of
the block; QR and a Rayleigh-Ritz step follow, until the residual of every
wanted component certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.components import stored

# Further directions in the block beside the wanted ones, and the filter's degree.
GUARD = 24
DEGREE = 6
# A component is certified when its residual, relative to the largest variance, is below this.
RESIDUAL = 1e-14
MOST_ROUNDS = 60
# Grid steps from the offset beyond which an entry counts as lying at this distance.
FARTHEST = 1 << 31

Sums = Callable[[np.ndarray], np.ndarray]


def on_grid(rows: DataFrame, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """(vec_id, x) of the usable rows of ``rows`` (vec_id, embedding): entries as whole grid steps.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite entry, or have
    another length than most. An entry c becomes floor(steps * c) + offset.
    """
    entry = F.col("embedding").cast("array<double>")
    bound = F.lit(float(FARTHEST))
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = rows.select(F.col("vec_id").cast("long"), entry.alias("c")).where(usable & (F.size("c") > 0))
    sizes = vectors.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    placed = F.transform("c", lambda c: F.floor(F.greatest(F.least(c * steps, bound), -bound)) + F.lit(offset))
    kept = vectors.where(F.size("c") == (sizes["size"] if sizes else 0))
    return kept.select("vec_id", placed.cast("array<long>").alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(rows: DataFrame, part: Sums) -> np.ndarray:
    """The sum of ``part`` over all vectors; partial sums are added in a tree of tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(batch)) for batch in batches if batch.num_rows), start=0)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"kind": [total.dtype.str], "data": [total.tobytes()]})

    parts = rows.select("x").mapInArrow(partial, "kind string, data binary").rdd
    return parts.map(lambda row: np.frombuffer(row.data, row.kind)).treeReduce(np.add)


def _orthonormal(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(block)[0]


def principal_components(
    product: Sums, dimensions: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors.

    ``product`` multiplies the covariance with a block of columns. A component whose
    variance is lost in rounding counts as having none.
    """
    width = min(dimensions, wanted + GUARD)
    block = _orthonormal(np.random.default_rng(11).standard_normal((dimensions, width)))
    times = product(block)
    low = _low_end(product, block, times) if width < dimensions else 0.0
    least = np.inf
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((block.T @ times + times.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, times = block @ turn, times @ turn
        residual = np.linalg.norm(times - block * values, axis=0)[:wanted].max(initial=0.0)
        # Rounding sets a floor: below it, another round brings nothing.
        settled = residual <= RESIDUAL * values[0] or (residual >= least / 2 and least < 1e-12 * values[0])
        if settled or values[0] <= 0:
            break
        least = min(least, residual)
        if width < dimensions:
            # A value below the damped range grows like one above it, and so comes to light here.
            low = min(low, values[-1])
            cut = values[np.flatnonzero(values > low + 0.01 * (values[0] - low))[-1]]
            block = _filtered(product, block, times, (low, cut), values[0])
        block = _orthonormal(block)
        times = product(block)
    else:
        raise ArithmeticError(f"components not certified after {MOST_ROUNDS} rounds: residual {residual}")
    real = values[:wanted] > 1e-13 * max(values[0], 0.0)
    return values[:wanted][real], block[:, :wanted][:, real]


def _low_end(product: Sums, block: np.ndarray, times: np.ndarray) -> float:
    """About the smallest eigenvalue: the least Ritz value of the block and its first products."""
    both = _orthonormal(np.hstack([block, times - block @ (block.T @ times)]))
    return float(np.linalg.eigvalsh(both.T @ product(both))[0])


def _filtered(
    product: Sums, block: np.ndarray, times: np.ndarray, damped: tuple[float, float], top: float
) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small over the damped range, times the block."""
    middle, half = sum(damped) / 2, (damped[1] - damped[0]) / 2
    # Scaled so that the strongest direction keeps its length.
    scale = first = half / (top - middle)
    before, now = block, (times - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (product(now) - middle * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def whiten(rows: DataFrame, components: int = 8, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """Whitened coordinates of the usable vectors of ``rows`` (vec_id, embedding).

    :func:`on_grid` says which rows are usable and how their entries become whole numbers
    x. A row per vector and component: vec_id, component (from 1, by falling variance),
    n (vectors), deviation (sum of (n * x - total)² over the dimensions, exact), whitened
    (the centred vector's coordinate in units of its standard deviation), explained
    (the component's share of all variance) and identity_error (how far the covariance
    of all whitened coordinates is from the identity, at most). Components without
    variance are left out, so a table of equal vectors, like an empty one, gives no
    rows. Repeated rows and ids count each time.
    """
    vectors = stored(on_grid(rows, steps, offset), "vectors")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    n = vectors.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    total = _total(vectors, lambda x: x.sum(0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    spread = float(_total(vectors, lambda x: np.square(centred(x)).sum(keepdims=True).ravel())[0]) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return (x.T @ (x @ block)).ravel()

        return _total(vectors, part).reshape(block.shape) / n

    values, directions = principal_components(product, len(total), min(components, len(total)))
    scaled = directions / np.sqrt(values)
    found = len(values)

    def spread_of_whitened(x: np.ndarray) -> np.ndarray:
        coordinates = centred(x) @ scaled
        return (coordinates.T @ coordinates).ravel()

    error = 0.0
    if found:
        covariance = _total(vectors, spread_of_whitened).reshape(found, found) / n
        error = float(np.abs(covariance - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            size = len(x)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), found))),
                "component": np.tile(np.arange(1, found + 1, dtype=np.int32), size),
                "n": np.full(size * found, n),
                "deviation": pa.array(
                    [d for d in exact_squares(n * x - total) for _ in range(found)], pa.decimal128(38, 0)
                ),
                "whitened": (centred(x) @ scaled).ravel(),
                "explained": np.tile(values / spread if spread else values, size),
                "identity_error": np.full(size * found, error),
            })

    return vectors.mapInArrow(project, schema)


def exact_squares(values: np.ndarray) -> list[Decimal]:
    """The sum of squares of each row of 64-bit whole numbers, without overflow.

    Numbers are split as high * 2²⁴ + low, so no product's sum leaves 64 bits for
    entries below 2⁵⁰; larger ones are squared as Python numbers.
    """
    if np.abs(values).max(initial=0) >> 50:
        return [Decimal(sum(v * v for v in row)) for row in values.tolist()]
    high, low = values >> 24, values & ((1 << 24) - 1)
    parts = [(a * b).sum(1).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [Decimal((hh << 48) + (hl << 25) + ll) for hh, hl, ll in zip(*parts)]
