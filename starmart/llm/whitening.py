"""Whitening of embeddings along the leading eigenvectors of their covariance.

The covariance matrix is never formed: Spark multiplies it by a few vectors at a
time, centring every embedding first.  The eigenvectors come from the block
Jacobi-Davidson method.  It looks for them in a small search space, extends that
by solving a projected correction equation for each vector that is not exact yet,
and locks those that are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.staging import stage
from starmart.llm.vectors import matrix

COMPONENTS = 32
# Search vectors beyond the wanted ones, and how many times their number the search space may grow to.
SPARE, GROWTH = 8, 3
# Products spent on one set of correction equations, and the share of a residual that may be left.
INNER_STEPS, INNER_REST = 12, 0.02
OUTER_STEPS = 200

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What whitens a vector: subtract ``near``, then ``rest``, project on ``components`` and divide by the root of ``variances``."""

    count: int
    near: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.near - self.rest


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the columns of ``against``."""
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
        size = np.linalg.norm(vectors, axis=0)
        vectors, strength, _ = np.linalg.svd(vectors[:, size > 0] / size[size > 0], full_matrices=False)
        vectors = vectors[:, strength > 1e-8]
    return vectors


def _minres(product: Product, right: np.ndarray) -> np.ndarray:
    """Nearly solve product(x) = right for all columns at once, each by its own minimal residuals."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", a, b)

    def share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = dot(b, b)
        return dot(a, b) / np.where(size > 0, size, np.inf)

    x, left = np.zeros_like(right), right
    goal = INNER_REST**2 * dot(right, right)
    earlier: list[tuple[np.ndarray, np.ndarray]] = []
    step, image = right, product(right)
    for _ in range(INNER_STEPS - 1):
        part = share(left, image)
        x, left = x + part * step, left - part * image
        if (dot(left, left) <= goal).all():
            break
        earlier = [(step, image), *earlier[:1]]
        step, image = image, product(image)
        for old_step, old_image in earlier:
            part = share(image, old_image)
            step, image = step - part * old_step, image - part * old_image
    return x


def leading_eigenpairs(product: Product, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix that is known by its products alone.

    Vectors are locked from the largest eigenvalue on, once their residuals are
    down to the rounding error of a product.
    """
    wanted = min(wanted, length)
    values, locked = np.zeros(0), np.zeros((length, 0))
    basis = _orthonormal(np.random.default_rng(0).standard_normal((length, min(length, wanted + SPARE))), locked)
    images = product(basis)
    for _ in range(OUTER_STEPS):
        ritz, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images - basis * ritz
        residuals -= locked @ (locked.T @ residuals)
        missing = wanted - len(values)
        exact = np.linalg.norm(residuals, axis=0) <= max(length, 64) * np.finfo(float).eps * max([*values[:1], ritz[0]])
        # A search space without room for more holds all eigenvectors.
        whole = basis.shape[1] + len(values) == length
        done = missing if whole or exact[:missing].all() else int(np.argmin(exact))
        values, locked = np.r_[values, ritz[:done]], np.c_[locked, basis[:, :done]]
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, images, ritz, residuals = basis[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        missing -= done
        aims = np.flatnonzero(~exact[done:][:missing])
        if basis.shape[1] + len(aims) > GROWTH * (wanted + SPARE):
            basis, images = basis[:, : missing + SPARE], images[:, : missing + SPARE]
        known = np.c_[locked, basis]

        def projected(x: np.ndarray, known: np.ndarray = known, shift: np.ndarray = ritz[aims]) -> np.ndarray:
            x = x - known @ (known.T @ x)
            x = product(x) - x * shift
            return x - known @ (known.T @ x)

        right = residuals[:, aims] - known @ (known.T @ residuals[:, aims])
        more = _orthonormal(_minres(projected, -right), known)
        basis, images = np.c_[basis, more], np.c_[images, product(more)]
    raise ArithmeticError(f"{wanted - len(values)} eigenvectors are not exact after {OUTER_STEPS} steps")


def _sound(table: DataFrame) -> DataFrame:
    return table.where("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a matrix that ``part`` finds for some of them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(part(matrix(batch["embedding"])) for batch in batches if batch.num_rows)
        if isinstance(found, np.ndarray):
            row, column = np.indices(found.shape)
            yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()), pa.array(found.ravel())], names=["i", "j", "value"])

    cells = vectors.select("embedding").mapInArrow(sums, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    total = np.zeros((i.max(initial=-1) + 1, j.max(initial=-1) + 1))
    total[i, j] = cells["value"].to_numpy()
    return total


def fit_whitening(table: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from ``table`` (embedding array of numbers) what whitens its vectors.

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out, and so are those whose length is not the most frequent one (the longer of
    equally frequent ones).  There are fewer components where the vectors vary in
    fewer directions, and none for an empty table.
    """
    sound = _sound(table).select(F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = sound.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    length, count = lengths["length"], lengths["count"]
    vectors = stage(sound.where(F.size("embedding") == length), "vectors")
    # A rounded mean can be subtracted from whole numbers without an error.
    near = np.rint(_total(vectors, lambda x: x.sum(axis=0)[None])[0] / count)
    rest, square = _total(vectors, lambda x: np.stack([(x - near).sum(axis=0), ((x - near) ** 2).sum(axis=0)])) / count
    fit = Whitening(count, near, rest, np.zeros((0, length)), np.zeros(0), float((square - rest**2).sum()))

    def product(right: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = fit.centred(x)
            return x.T @ (x @ right)

        return _total(vectors, part) / count

    values, found = leading_eigenpairs(product, length, components)
    varied = values > length * np.finfo(float).eps * values[0]
    return fit._replace(components=found.T[varied], variances=values[varied])


def whiten(table: DataFrame, fit: Whitening) -> DataFrame:
    """The rows of ``table`` whose vectors can be whitened, with a column ``whitened`` (array of doubles) that replaces any other of this name.

    Left out are vectors that are null, hold null or non-finite entries, or are of
    another length than those of ``fit``.  Repeated rows stay.
    """
    rows = _sound(table).where(F.size("embedding") == len(fit.near)).drop("whitened")
    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fit.centred(matrix(batch["embedding"])) @ fit.components.T / np.sqrt(fit.variances)
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield batch.append_column("whitened", pa.ListArray.from_arrays(ends, found.ravel()))

    return rows.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, fit: Whitening) -> float:
    """The largest absolute difference between the covariance of all whitened vectors and the identity."""
    vectors = whitened.select(F.col("whitened").alias("embedding"))
    if not len(fit.variances):
        return 0.0
    mean = _total(vectors, lambda x: x.sum(axis=0)[None])[0] / fit.count
    covariance = _total(vectors, lambda x: (x - mean).T @ (x - mean)) / fit.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())
