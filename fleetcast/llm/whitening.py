"""Whitening embeddings: coordinates along the directions in which they vary most, each with variance one.

Spark gathers the covariance; its size depends on the number of dimensions only.  The leading eigenvectors come from contour
integrals: solves with the covariance shifted to points on a circle around an interval of eigenvalues, summed up by a
quadrature rule, project onto the eigenvectors of that interval, and a Rayleigh-Ritz step separates them.  The signs of the
pivots of a shifted covariance count the eigenvalues above the shift (its inertia), so none can be missed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table
from fleetcast.session import run_path

COMPONENTS = 4
#: Steps of the integer grid per unit.
STEPS = 256
#: Quadrature points on the upper half of each circle.
POINTS = 12
#: Largest number of a pivot's neighbour, relative to it, for which the pivot is taken alone.
ALONE = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: the positive pivots of its elimination."""
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest) and np.any(rest):
        diagonal, beside = np.abs(np.diag(rest)), np.abs(rest - np.diag(np.diag(rest)))
        pivot = [int(diagonal.argmax())]
        if diagonal.max() < ALONE * beside.max():
            pivot = list(np.unravel_index(beside.argmax(), beside.shape))  # such a block has one eigenvalue of either sign
        found += len(pivot) == 2 or rest[pivot[0], pivot[0]] > 0
        kept = np.setdiff1d(np.arange(len(rest)), pivot)
        across = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return int(found)


def intervals(matrix: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals from the largest eigenvalue down, with the number of eigenvalues in each; ``wanted`` are in them, or all
    above zero.

    Bisection by counts finds bounds close around these eigenvalues, however close to each other they are."""
    norm = float(np.abs(matrix).sum(0).max(initial=0)) * 1.01
    low, above = norm * len(matrix) * 1e-14, norm
    total = count_above(matrix, low) if norm else 0
    for _ in range(60):
        if total <= 2 * wanted:
            break
        middle = (low + above) / 2
        if (count := count_above(matrix, middle)) >= wanted:
            low, total = middle, count
        else:
            above = middle
    inner, high = low, norm
    while total and high - inner > 0.05 * (high - low):
        middle = (inner + high) / 2
        inner, high = (middle, high) if count_above(matrix, middle) else (inner, middle)
    found = 0
    while found < total:
        # Eigenvalues of different magnitude are projected apart.
        bound = high / 2 if high > 4 * low else low
        inside = (count_above(matrix, bound) if bound > low else total) - found
        if inside:
            yield bound, high, inside
        found, high = found + inside, bound


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, falling, and their unit eigenvectors as columns.

    If eigenvalues just outside slow the projection down, it goes on with twice the vectors."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 - places))
    filters = [(w * t, np.linalg.inv((middle + t) * np.eye(size) - matrix)) for t, w in zip(turns, weights)]
    draw, scale, width = np.random.default_rng(0), np.abs(matrix).max(), 2 * count + 4
    space = draw.standard_normal((size, min(size, width)))
    while True:
        for _ in range(10):
            basis, _ = np.linalg.qr(sum((w * (solve @ space)).real for w, solve in filters))
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ mix
            inside = (values > low) & (values <= high)
            missed = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0)
            if inside.sum() == count and missed <= 1e-15 * size * scale:
                return values[inside][::-1], space[:, inside][:, ::-1]
        if space.shape[1] == size:  # rounding alone is left
            best = np.argsort(np.abs(values - middle))[:count]
            best = best[np.argsort(-values[best])]
            return values[best], space[:, best]
        space = np.hstack([space, draw.standard_normal((size, min(size - space.shape[1], space.shape[1])))])


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    parts = [eigenpairs_between(matrix, *each) for each in intervals(matrix, min(wanted, len(matrix)))]
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    return np.concatenate([v for v, _ in parts])[:wanted], np.hstack([x for _, x in parts])[:, :wanted]


def on_grid(vector: Column) -> Column:
    """A vector's entries as whole numbers of 256ths, rounded down; null if it is null or has a null or non-finite entry.

    Entries beyond the range of a long become its ends."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * STEPS).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors in the column ``x`` and their exact sum in each dimension."""
    entries = vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i")
    rows = entries.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("c").cast("decimal(20,0)")).alias("s")).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), [int(r["s"]) for r in rows]


def covariance(vectors: DataFrame, center: np.ndarray, n: int) -> np.ndarray:
    """Mean product of the centred entries of the column ``x`` for each pair of dimensions.

    A task adds up its own rows; only these sums are shuffled."""
    size = len(center)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - center
            total += centred.T @ centred
        yield pa.record_batch({"cell": np.arange(size * size, dtype=np.int64), "part": total.ravel()})

    sums = vectors.select("x").mapInArrow(products, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("sum"))
    out = np.zeros(size * size)
    for cell, total in sums.collect():
        out[cell] = total / n
    return (out + out.reshape(size, size).T.ravel()).reshape(size, size) / 2


def whiten(rows: DataFrame, vector: str, key: str, components: int = COMPONENTS) -> DataFrame:
    """Each row's coordinates along the leading components, and how far the row is from the mean.

    Returns ``key, n, deviation, whitened, explained, identity_error``.  Vectors are put on a grid of 256ths, and each
    distinct one counts once in means and covariances; ``n`` is their number.  ``whitened`` and ``explained`` (each
    component's share of the variance) have an element per component, of which there are fewer if fewer have a variance.
    ``deviation`` is the squared distance from the mean times ``n`` squared, exact, or null if it exceeds a long.
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity.

    Rows are left out whose vector is null, has a null or non-finite entry, or is shorter than the longest.  Components of
    equal variance may be any of the possible ones, the same for all rows."""
    spark = rows.sparkSession
    placed = rows.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x")).where(F.col("x").isNotNull())
    size = placed.agg(F.max(F.size("x"))).first()[0] or 0
    placed = placed.where(F.size("x") == size)
    folder = run_path(spark, "distinct_vectors")
    placed.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n, sums = column_sums(distinct)
    center = np.array([s / n for s in sums])
    spread = covariance(distinct, center, n) if n else np.zeros((size, size))
    values, vectors = leading_eigenpairs(spread, components)
    axes = vectors / np.sqrt(values)
    explained = [float(v / np.trace(spread)) for v in values]
    most = max(map(abs, sums), default=0)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.array(sums, np.float64 if most >= 2**63 else np.int64)
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            furthest = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + most
            if furthest**2 * size < 2**63:
                away = n * x - total
                deviation = np.einsum("ij,ij->i", away, away).tolist()
            else:
                exact = (sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x.tolist())
                deviation = [d if d < 2**63 else None for d in exact]
            white = (x - center) @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.record_batch({"key": batch.column("key"), "deviation": pa.array(deviation, pa.int64()), "whitened": lists})

    def whitened(of: DataFrame) -> DataFrame:
        return of.mapInArrow(along, f"key {of.schema['key'].dataType.simpleString()}, deviation long, whitened array<double>")

    error = None
    if len(values):
        again = whitened(distinct.select(F.lit(None).cast("long").alias("key"), "x")).select(F.col("whitened").alias("x"))
        means = again.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.avg("c").alias("mean")).orderBy("i")
        got = covariance(again, np.array([r["mean"] for r in means.collect()]), n)
        error = float(np.abs(got - np.eye(len(values))).max())
    return whitened(placed).select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``embeddings`` table whitened, with a row for each vector and component."""
    found = whiten(table(spark, tables_dir, "embeddings"), "embedding", "vec_id")
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "of"))
    return each.select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", F.col("of.whitened").alias("whitened"),
        F.col("of.explained").alias("explained"), "identity_error",
    )
