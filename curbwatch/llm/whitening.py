"""Whitening of embeddings: leading principal components with variance 1 each.

Mean and covariance are added up on the cluster over the distinct vectors, so copies
don't count twice. The components are eigenvectors of the covariance, which has a row per
dimension and is decomposed on one machine (see ``spectrum``).

Vectors are lists of whole numbers, as ``quantised`` makes them, so equal vectors are told
surely, and sums and distances are exact.

Defined results: vectors that are missing or hold an entry that is missing, not finite or
beyond ``LARGEST``, are left out, and so are those of another length than most; copies get
equal rows; components without variance are left out; an empty table, or one whose vectors are
all equal, gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.spectrum import leading_pairs
from curbwatch.session import new_work_dir

COMPONENTS = 16
LARGEST = 1 << 31


def quantised(vector: Column, steps: int, offset: int) -> Column:
    """Entries in ``steps`` to the unit, rounded down, plus ``offset``; missing if one has no such value."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * steps) < LARGEST - offset, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("bigint") + offset))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as an array with a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches, combined in a tree over the cluster."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()]), pa.array([total.dtype.str])], names=["total", "kind"])

    rows = vectors.mapInArrow(summed, "total binary, kind string").rdd
    return rows.map(lambda row: np.frombuffer(row.total, row.kind)).treeReduce(np.add, 3)


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the leading components, one row for each.

    ``vectors`` has an id and a ``vector``. Columns: the id, ``component`` from 1 by falling
    variance, ``n`` distinct vectors, ``deviation`` (the sum of squares of n times the distance from the
    mean, exact; missing beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error``, the largest difference between the measured
    covariance of the whitened vectors and the identity.
    """
    key = next(name for name in vectors.columns if name != "vector")
    kind = dict(vectors.dtypes)[key]
    schema = (
        f"{key} {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    usable = stored(vectors.where("size(vector) > 0").select(key, "vector"), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == lengths[0].length)
    distinct = stored(usable.select("vector").distinct(), "distinct-vectors")

    *sums, n = added_up(distinct, lambda rows: np.append(rows.sum(axis=0), len(rows))).tolist()
    base = np.array([total // n for total in sums])
    rest = np.array([total % n / n for total in sums])
    # Whole parts go first, so large means cost no digits.
    centred = lambda rows: (rows - base) - rest
    size = len(base)
    covariance = added_up(distinct, lambda rows: (centred(rows).T @ centred(rows)).ravel()).reshape(size, size) / n
    variances, directions = leading_pairs((covariance + covariance.T) / 2, components)
    found = len(variances)
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)

    def products(rows: np.ndarray) -> np.ndarray:
        new = centred(rows) @ scaled
        return np.append(new.T @ new, new.sum(axis=0)).ravel()

    totals = added_up(distinct, products) / n
    means = totals[found**2 :]
    error = float(np.abs(totals[: found**2].reshape(found, found) - np.outer(means, means) - np.eye(found)).max())
    explained, exact = variances / np.trace(covariance), np.array(sums)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1))
            distances = n * rows - exact
            fits = (distances.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviations = pa.array((distances**2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(rows)), found)
            columns = [
                batch.column(0).take(pa.array(each)), np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows)), np.full(len(each), n),
                deviations.take(pa.array(each)), (centred(rows) @ scaled).ravel(), np.tile(explained, len(rows)), np.full(len(each), error),
            ]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    names = [column.split()[0] for column in schema.split(", ")]
    return usable.mapInArrow(described, schema)
