"""Whitening of embeddings: their principal components, scaled to unit variance.

The covariance matrix is never formed. Spark multiplies it with a few vectors at a time: each
task multiplies its centred rows, and Spark adds the tasks' products. On these products runs a
Jacobi-Davidson search for the largest eigenvalues. Its state is a few vectors as long as an
embedding, whatever the number of rows, and stays with the driver program.

Sums and means are exact: components are whole numbers, and a row is centred as (n * x - sum) / n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.llm.vectors import as_matrix, bounded_components, is_usable
from brinelake.sources.inputs import read_input
from brinelake.storage import stored

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: MINRES steps for each correction, and vectors that the search keeps, in multiples of the components sought.
STEPS, WIDEST = 4, 6
_BLOCK = 1024

Product = Callable[[np.ndarray], np.ndarray]


def _summed(rows: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of the array that `work` makes of one. Spark adds the tasks' arrays by position."""
    number = {"double": np.float64, "long": np.int64}[kind]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(batch) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(number))], ["position", "value"])

    sums = rows.mapInArrow(added, f"position long, value {kind}").groupBy("position").agg(F.sum("value")).collect()
    out = np.zeros(len(sums), number)
    for position, value in sums:
        out[position] = value
    return out


def _orthonormal(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The vectors made orthogonal to `others` and each other; those that depend on them are left out."""
    known = np.hstack(others) if others else np.empty((len(vectors), 0))
    out = known
    for v in vectors.T:
        size = np.linalg.norm(v)
        for _ in range(3):
            v = v - out @ (out.T @ v)
        if size and np.linalg.norm(v) > 1e-10 * size:
            v = v / np.linalg.norm(v)
            v = v - out @ (out.T @ v)
            out = np.column_stack((out, v / np.linalg.norm(v)))
    return out[:, known.shape[1] :]


def _minres(product: Product, targets: np.ndarray, steps: int) -> np.ndarray:
    """For each target the vector of its Krylov space whose product comes nearest to it.

    `product` is symmetric for each column, and takes all columns at once.
    """
    size = np.linalg.norm(targets, axis=0)
    basis = [targets / np.where(size > 0, size, 1)]
    bands = np.zeros((targets.shape[1], steps + 1, steps))
    for j in range(steps):
        new = product(basis[j])
        for _ in range(2):  # once would do but for rounding errors
            for i, old in enumerate(basis):
                share = (old * new).sum(axis=0)
                bands[:, i, j] += share
                new = new - share * old
        bands[:, j + 1, j] = length = np.linalg.norm(new, axis=0)
        basis.append(new / np.where(length > 0, length, 1))
    out = np.zeros_like(targets)
    for c, band in enumerate(bands):
        weights = np.linalg.lstsq(band, np.eye(steps + 1)[0] * size[c], rcond=None)[0]
        out[:, c] = sum(w * b[:, c] for w, b in zip(weights, basis))
    return out


def largest_eigenpairs(product: Product, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix without negative ones, and their vectors as columns.

    The search keeps a subspace. Its best approximations (Ritz pairs) are locked, largest first,
    once their residuals are rounding errors. For the others, corrections orthogonal to all that is known widen the
    subspace. It starts anew from its best vectors when it gets too wide.
    """
    values, locked = np.empty(0), np.empty((dimensions, 0))
    space = _orthonormal(np.random.default_rng(13).standard_normal((dimensions, count)))
    images = product(space)
    while True:
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        outside = images - locked @ (locked.T @ images)
        residuals = outside - space * ritz
        wanted = count - len(values)
        rounding = 4 * dimensions * np.finfo(float).eps * max(ritz[0], *values, 0.0)
        whole = locked.shape[1] + space.shape[1] == dimensions  # nothing is left to search
        good = whole | (np.linalg.norm(residuals[:, :wanted], axis=0) <= rounding)
        done = wanted if good.all() else int(good.argmin())
        values, locked = np.append(values, ritz[:done]), np.hstack((locked, space[:, :done]))
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:], residuals[:, done:wanted]
        open_now = residuals.shape[1]
        near = np.hstack((locked, space[:, :open_now]))
        outward = lambda v: v - near @ (near.T @ v)
        corrections = _minres(lambda v: outward(product(v) - v * ritz[:open_now]), -outward(residuals), STEPS)
        if space.shape[1] + open_now > WIDEST * count:
            space, images = space[:, : 2 * count], images[:, : 2 * count]
        added = _orthonormal(corrections, locked, space)
        if not added.shape[1]:  # the corrections lie in the subspace already
            added = _orthonormal(np.random.default_rng(len(values)).standard_normal((dimensions, 1)), locked, space)
        space, images = np.hstack((space, added)), np.hstack((images, product(added)))


class Whitening(NamedTuple):
    """What whitens a vector: the rows fitted on, their sums, and the components as columns."""

    rows: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - sum, for rows of whole components x."""
        return self.rows * vectors - self.sums


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Fit on each distinct vector once; `vectors` has one column `x` of equally long arrays of whole numbers.

    Components without variance are left out, so there may be fewer than `count`.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    rows, dimensions = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    matrix = lambda batch: as_matrix(batch["x"], dimensions)
    sums = _summed(distinct, lambda batch: matrix(batch).sum(axis=0), "long") if dimensions else np.empty(0, np.int64)
    exact = Whitening(rows, sums, np.empty(0), np.empty((dimensions, 0)), 0.0, 0.0)
    if not dimensions:
        return exact

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                block = exact.deviations(matrix(batch.slice(start, _BLOCK))) / rows
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    # Blocks of rows as bytes: every product reads them again, without taking arrays apart.
    blocks = stored(distinct.mapInArrow(centred, "block binary"), "centred-vectors")

    def over_blocks(work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        arrays = lambda batch: (np.frombuffer(b.as_py()).reshape(-1, dimensions) for b in batch["block"])
        return _summed(blocks, lambda batch: sum(map(work, arrays(batch)))) / rows

    def product(columns: np.ndarray) -> np.ndarray:
        return over_blocks(lambda block: block.T @ (block @ columns)).reshape(columns.shape)

    trace = float(over_blocks(lambda block: np.square(block).sum(keepdims=True))[0])
    if not trace:
        return exact
    values, components = largest_eigenpairs(product, dimensions, min(count, dimensions))
    varied = values > dimensions * np.finfo(float).eps * trace
    values, components = values[varied], components[:, varied]
    scaled = components / np.sqrt(values)

    def squares(block: np.ndarray) -> np.ndarray:
        white = block @ scaled
        return white.T @ white

    error = np.abs(over_blocks(squares).reshape(len(values), -1) - np.eye(len(values))).max()
    return Whitening(rows, sums, values, components, trace, float(error))


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """Each vector's `count` whitened components, and the fitted whitening.

    `embeddings` has vec_id (long) and embedding. Rows whose vector is null, or holds a null or a
    non-finite component, are dropped. A component c counts as floor(64 * c) + 1,000,000. A shorter vector counts as
    ending in zeros. Repeated rows are all returned, but fitted on once. Returned are vec_id, deviation (the
    sum of (n * x - sum)^2, exact; null if it takes more than 64 bits) and whitened, an array
    that is as long as there are components with variance: none for fewer than two different vectors.
    """
    usable = embeddings.where(is_usable(F.col("embedding")))
    whole = usable.select("vec_id", bounded_components(F.col("embedding"), SCALE).alias("x"))
    longest = whole.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    filled = F.concat("x", F.array_repeat(F.lit(0), F.lit(longest) - F.size("x")))
    rows = whole.select("vec_id", F.transform(filled, lambda c: c + OFFSET).alias("x"))
    model = fit(rows, count)
    scaled = model.components / np.sqrt(model.eigenvalues)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = model.deviations(as_matrix(batch["x"], longest))
            fits = longest * int(np.abs(far).max(initial=0)) ** 2 < 1 << 63
            squares = np.square(far if fits else far.astype(object)).sum(axis=1)
            white = (far / max(model.rows, 1)) @ scaled
            ends = pa.array(np.arange(len(far) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    return rows.mapInArrow(projected, "vec_id long, deviation long, whitened array<double>"), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each vector and component, with the component's share of the variance."""
    rows, model = whiten(read_input(spark, folder, "embeddings"))
    shares = F.array(*(F.lit(float(v / model.trace)) for v in model.eigenvalues)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
