"""Whitening of embeddings: their main directions, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.llm.eigen import largest_eigenpairs

COMPONENTS = 8


@dataclass
class Moments:
    """Number, sums and covariance (divisor `n`) of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """Eigenvalues of the covariance in falling order, their unit vectors as columns, and what they came from."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray

    def explained(self) -> list[float]:
        """Share of the whole variance that each component has."""
        return (self.values / max(np.trace(self.moments.covariance), 1e-300)).tolist()


def usable(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have `width` entries (none, where it is 0), all finite, and these vectors as a matrix."""
    fitting = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), width or -1), False))
    matrix = column.filter(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(int(fitting.sum()), width)
    finite = np.isfinite(matrix).all(1)
    fitting[fitting] = finite
    return fitting, matrix[finite]


def summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the table that `part` makes of a batch. Each task adds up its own batches;
    then every row of the table is added up by itself."""
    schema = pa.schema([("row", pa.int64()), ("sums", pa.list_(pa.float64()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(usable(batch.column(0), width)[1]) for batch in batches), 0)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total))), pa.array(total.tolist())], schema=schema)

    def combine(group: pa.Table) -> pa.Table:
        rows = np.sort(np.stack(group["sums"].to_numpy()), 0)
        return pa.table([group["row"][:1], pa.array([rows.sum(0).tolist()])], schema=schema)

    parts = vectors.mapInArrow(add, "row long, sums array<double>")
    rows = parts.groupBy("row").applyInArrow(combine, "row long, sums array<double>").collect()
    return np.array([row.sums for row in sorted(rows)])


def moments(rows: DataFrame, column: str) -> Moments:
    """Moments of the vectors of a column. Vectors count if all their entries are finite and they have the most
    common length (of equally common ones the greatest). Vectors are centred before they are multiplied."""
    vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 0
    totals = summed(vectors, width, lambda x: np.append(x.sum(0), len(x))[None]) if width else np.zeros((0, 0))
    n = int(totals[0, -1]) if len(totals) else 0
    if not n:
        return Moments(0, np.zeros(width), np.zeros((width, width)))
    sums = totals[0, :-1]
    mean = sums / n
    products = summed(vectors, width, lambda x: (x - mean).T @ (x - mean))
    return Moments(n, sums, (products + products.T) / (2 * n))


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Find the components of largest variance. There are fewer than asked for where the vectors vary in fewer
    directions, and none without a usable vector."""
    found = moments(rows, column)
    return Whitening(found, *largest_eigenpairs(found.covariance, components))


def whiten(rows: DataFrame, whitening: Whitening, column: str = "embedding", target: str = "whitened") -> DataFrame:
    """Add the column `target`: each vector less the mean, projected on the components and divided by their
    standard deviations. It is null where the vector is null, has a null or non-finite entry or another length
    than those learned from. A column of that name is replaced; all others stay."""
    centre = whitening.moments.sums / max(1, whitening.moments.n)
    scaled = whitening.vectors / np.sqrt(whitening.values)
    kept = rows.drop(target)
    given = kept.withColumn(target, F.col(column).cast("array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting, matrix = usable(batch.column(batch.num_columns - 1), len(centre))
            results = iter(((matrix - centre) @ scaled).tolist())
            made = pa.array([next(results) if fits else None for fits in fitting], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=batch.schema.names)

    return given.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(target, T.ArrayType(T.DoubleType()))]))


def distance_from_identity(rows: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the covariance of whitened vectors less the identity; 0 without vectors."""
    covariance = moments(rows, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
