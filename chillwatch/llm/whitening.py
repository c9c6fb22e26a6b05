"""Whitening of embeddings: directions of equal variance, free of correlation.

Vectors are first put on an integer grid, so that means and deviations are
exact sums. The directions are fitted on the distinct grid vectors: each task
reduces its centred rows to a triangle by QR, triangles are merged the same
way until few are left, and the last one gives the singular values. The
covariance matrix itself is never formed, so small variances keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillwatch.llm.singular import right_singular
from chillwatch.session import work_root

# Triangles that are merged in one task, and rows worked on in one step.
FAN_IN = 64
ROWS = 4096
# Grid values are kept within this, so that their products with row counts stay whole numbers.
LIMIT = 1 << 30


class Whitening(NamedTuple):
    """A fitted whitening: ``count`` distinct vectors with per-dimension ``sums``; ``directions`` are columns."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def _grid(column: pa.Array, steps: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid vectors of the usable rows of a list column, and which rows these are."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten()
    values = np.asarray(flat.cast(pa.float64()).fill_null(np.nan))
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.cumsum(lengths)
    usable = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    kept = values[np.repeat(usable, lengths)]
    widths = np.unique(lengths[usable])
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {widths.tolist()}")
    grid = np.clip(np.floor(kept * steps) + offset, -LIMIT, LIMIT).astype(np.int64)
    return grid.reshape(int(usable.sum()), -1), usable


def _rows(cells: pa.Array) -> np.ndarray:
    """Grid vectors from their stored bytes."""
    _, _, data = cells.buffers()
    offsets = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset : cells.offset + len(cells) + 1]
    return np.frombuffer(data, np.int32, (offsets[-1] - offsets[0]) // 4, offsets[0]).reshape(len(cells), -1).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _summed(parts: DataFrame) -> np.ndarray:
    """Totals of ``value`` by ``cell`` (as many rows as one vector or one small matrix has entries)."""
    rows = parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([r["value"] for r in rows])


def _totals(fit: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and sum of each dimension, exactly."""

    def add(batches):
        count, total = 0, 0
        for batch in _slices(batches):
            x = _rows(batch.column(0))
            count, total = count + len(x), total + x.sum(0)
        if count:
            values = np.append(count, total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    found = _summed(fit.mapInArrow(add, "cell long, value long"))
    return (int(found[0]), found[1:].astype(np.int64)) if len(found) else (0, np.zeros(0, np.int64))


def _triangle(fit: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    width = len(sums)

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    def stored(batches):
        return (np.frombuffer(cell.as_py()).reshape(-1, width) for batch in batches for cell in batch.column(0))

    parts = fit.rdd.getNumPartitions()
    found = fit.mapInArrow(lambda b: reduce((_rows(s.column(0)) * count - sums) / count for s in _slices(b)), "r binary")
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        found = found.repartition(parts).mapInArrow(lambda b: reduce(stored(b)), "r binary")
    blocks = [np.frombuffer(row["r"]).reshape(-1, width) for row in found.collect()]  # at most FAN_IN small triangles
    r = np.linalg.qr(np.vstack(blocks), mode="r")
    return np.vstack([r, np.zeros((width - len(r), width))])


def grid_vectors(vectors: DataFrame, vector: str, steps: int, offset: int) -> DataFrame:
    """Each distinct grid vector of the usable rows once, as bytes in column ``x``."""

    def encode(batches):
        for batch in _slices(batches):
            x, _ = _grid(batch.column(0), steps, offset)
            cells = [row.tobytes() for row in np.unique(x.astype(np.int32), axis=0)] if x.size else []
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.binary())], ["x"])

    return vectors.select(F.col(f"`{vector}`")).mapInArrow(encode, "x binary").distinct()


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Fit on the grid vectors ``fit`` (column ``x``); None without any."""
    count, sums = _totals(fit)
    if not count:
        return None
    r = _triangle(fit, count, sums)
    squares, directions = right_singular(r, components)
    return Whitening(count, sums, directions, squares / count, float((r**2).sum() / count))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest distance of an entry of the whitened vectors' covariance from the identity matrix, over ``fit``."""
    count, sums, scaled = model.count, model.sums, model.directions / np.sqrt(model.variances)
    width = scaled.shape[1]

    def products(batches):
        total = np.zeros((width + 1, width))
        for batch in _slices(batches):
            y = ((_rows(batch.column(0)) * count - sums) / count) @ scaled
            total += np.vstack([y.T @ y, y.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    found = _summed(fit.mapInArrow(products, "cell long, value double")).reshape(width + 1, width) / count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
           steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every usable row: one row per row of ``vectors`` and component.

    An entry ``c`` becomes ``x = floor(steps * c) + offset``. Returns ``key``,
    ``component`` (from 1, by falling variance), ``n`` (distinct grid vectors,
    on which the directions are fitted), ``deviation`` (sum over dimensions of
    ``(n * x - sum)^2``; null beyond a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened covariance is from the identity matrix).

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out; repeated rows and null keys stay. Vectors of different lengths
    raise an error. Directions without variance can't be whitened and have no
    rows, so equal vectors alone, like an empty table, give none.
    """
    work_root(vectors.sparkSession)
    # Read by three passes; also keeps the rows of each of them the same after a lost executor.
    fit = grid_vectors(vectors, vector, steps, offset).checkpoint()
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(fit, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(fit, model)
    count, sums, scaled = model.count, model.sums, model.directions / np.sqrt(model.variances)
    explained, width = model.variances / model.total_variance, len(model.variances)

    def project(batches):
        for batch in _slices(batches):
            x, usable = _grid(batch.column(1), steps, offset)
            if not x.size:
                continue
            centred = x * count - sums
            far = (centred.astype(float) ** 2).sum(1) > 9.2e18
            deviation = np.where(far, 0, (centred * centred).sum(1))
            keys, n = batch.column(0).filter(pa.array(usable)), len(x)
            each = np.repeat(np.arange(n), width)
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), n)),
                pa.array(np.full(n * width, count)), pa.array(deviation[each], mask=far[each]),
                pa.array((centred / count @ scaled).ravel()), pa.array(np.tile(explained, n)),
                pa.array(np.full(n * width, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
