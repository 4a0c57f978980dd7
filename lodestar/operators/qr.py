"""Least squares and spectra of tall tables through a tree of QR factors.

A sum of squares loses every direction whose spread is below about 1e-8 of the largest one.
A triangular factor of the rows themselves keeps them down to 1e-15. Each task turns its rows
of a group into one small factor, and factors are merged in two steps. So the rows of a group
never meet in one place, and a group of any size costs a merge only small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

#: Groups that a task holds before it hands on their factors.
HELD_GROUPS = 10_000
#: Factors of a group that the last merge sees at most.
FAN_IN = 64
#: A column whose part outside the columns before it is smaller than this depends on them.
DEPENDENT = 1e-10


def _factor(rows: np.ndarray) -> np.ndarray:
    """Square triangular factor of the rows, filled up with zeros if they are few."""
    width = rows.shape[1]
    factor = np.linalg.qr(rows, mode="r")
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def triangular_factors(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Per group: the number of rows ``n`` and ``factor``, the triangular factor R of the matrix
    with a column of ones and then ``columns``, row by row. Its part without the first row
    and column is the factor of the centred columns.

    ``columns`` must be free of NULLs. A NULL in ``by`` is a group like any other.
    """
    width = len(columns) + 1
    data = df.select(*by, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(columns)])
    keys = [data.schema[b] for b in by]
    schema = StructType([*keys, StructField("n", LongType()), StructField("factor", ArrayType(DoubleType())), StructField("_task", IntegerType())])

    def table(held: dict, kinds: pa.Schema, task: int) -> pa.RecordBatch:
        columns = [pa.array([k[i] for k in held], kinds.field(b).type) for i, b in enumerate(by)]
        columns += [pa.array([n for n, _ in held.values()], pa.int64()), pa.array([r.ravel() for _, r in held.values()], pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([task] * len(held), pa.int32())], schema.names)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, kinds = TaskContext.get().partitionId() % FAN_IN, {}, None
        for batch in batches:
            if not len(batch):
                continue
            kinds = batch.schema
            rows = np.column_stack([np.ones(len(batch)), *[batch.column(f"_x{i}").to_numpy() for i in range(width - 1)]])
            places = {}
            for at, key in enumerate(zip(*[batch.column(b).to_pylist() for b in by]) if by else [()] * len(batch)):
                places.setdefault(key, []).append(at)
            for key, at in places.items():
                n, factor = held.get(key, (0, np.empty((0, width))))
                held[key] = n + len(at), _factor(np.vstack([factor, rows[at]]))
            if len(held) > HELD_GROUPS:
                yield table(held, kinds, task)
                held = {}
        if held:
            yield table(held, kinds, task)

    def merge(factors: pa.Table) -> pa.Table:
        rows = factors.column("factor").combine_chunks().flatten().to_numpy().reshape(-1, width)
        one = factors.slice(0, 1)
        total = int(np.sum(factors.column("n").to_numpy()))
        one = one.set_column(one.schema.get_field_index("n"), "n", pa.array([total], pa.int64()))
        return one.set_column(one.schema.get_field_index("factor"), "factor", pa.array([_factor(rows).ravel()], pa.list_(pa.float64())))

    factors = data.mapInArrow(reduce_rows, schema)
    for level in ([*by, "_task"], by):
        factors = factors.groupBy(*level).applyInArrow(merge, schema)
    return factors.drop("_task")


def centred_factor(factor: np.ndarray) -> np.ndarray | None:
    """Factor of the centred columns; None if one is constant or depends on those before it."""
    centred = factor[1:, 1:]
    spread = np.linalg.norm(centred, axis=0)
    varies = spread > 1e-13 * np.linalg.norm(factor[:, 1:], axis=0)
    return centred if np.all(varies & (np.abs(np.diag(centred)) > DEPENDENT * spread)) else None
