"""Whitening of vectors, with covariances recovered from variances alone.

By polarisation, the covariance of two dimensions is half of what the variance
of their sum has over the sum of their variances. So the only figures gathered
from the vectors are squares: of every centred dimension and of every sum of
two. Components are whole numbers and are centred on a whole number next to
their mean, so all sums are exact, in whatever order tasks add them up. The
matrix put together from them has as many rows as the vectors have dimensions,
and its eigenvectors are found by the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this are cut to it, which keeps every total within 38 digits.
LARGEST = 2.0 ** 45
#: Vectors handled at once; their sums of two dimensions then stay in the processor's cache.
BLOCK = 1024
#: Sums of squares below this are exact in 64 bits.
EXACT = 2 ** 62

WHOLE = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """What is known of all vectors of one length: their number, sums, covariance and leading components."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance (0 if there is none)."""
        return self.values / (np.trace(self.covariance) or 1.0)

    def project(self, whole: np.ndarray) -> np.ndarray:
        """Vectors along the components in units of their deviation; NaN for a component without variance."""
        scale = np.sqrt(np.where(self.values > 0, self.values, np.nan))
        return ((whole - self.centre) - self.rest.astype(np.float64) / self.n) @ self.vectors / scale

    def deviations(self, whole: np.ndarray) -> list[int]:
        """The exact square of each vector's distance from the mean, times the square of their number."""
        centred = whole - self.centre
        if centred.shape[1] * (self.n * (int(np.abs(centred).max(initial=0)) + 1)) ** 2 >= EXACT:
            centred = centred.astype(object)
        return (((centred * self.n - self.rest) ** 2).sum(axis=1)).tolist()


def _whole(batches: Iterable[pa.RecordBatch], scale: int, offset: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and ``floor(scale * c) + offset`` of usable vectors, in blocks of one length."""
    for batch in batches:
        lists = batch.column(1)
        ends = lists.offsets.to_numpy().astype(np.int64)
        sizes, firsts = np.diff(ends), ends[:-1] - ends[0]
        flat = lists.values.slice(int(ends[0]), int(ends[-1] - ends[0]))
        flat = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null component turns into NaN
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
        usable = lists.is_valid().to_numpy(zero_copy_only=False) & (bad[firsts + sizes] == bad[firsts]) & (sizes > 0)
        for size in np.unique(sizes[usable]):
            rows = np.flatnonzero(usable & (sizes == size))
            for start in range(0, len(rows), BLOCK):
                own = rows[start:start + BLOCK]
                values = np.floor(flat[firsts[own][:, None] + np.arange(size)] * scale)
                yield batch.column(0).take(pa.array(own)), np.clip(values, -LARGEST, LARGEST).astype(np.int64) + offset


def _gathered(parts: DataFrame, keys: list[str]) -> dict[int, dict[tuple[int, ...], int]]:
    """Exact totals over all tasks, by vector length and then by the other keys."""
    found: dict[int, dict[tuple[int, ...], int]] = {}
    for row in parts.groupBy("size", *keys).agg(F.sum("total").alias("total")).toLocalIterator():
        found.setdefault(row["size"], {})[tuple(row[k] for k in keys)] = int(row["total"])
    return found


def _rows(size: int, keys: list[np.ndarray], totals: Iterable[int]) -> pa.RecordBatch:
    columns = [np.full(len(keys[0]), size, np.int32), *(k.astype(np.int32) for k in keys)]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.array([Decimal(int(t)) for t in totals], WHOLE)],
        ["size", *"ij"[:len(keys)], "total"])


def _centres(plain: DataFrame, scale: int, offset: int) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the number of vectors, the whole part of each dimension's mean and what is left of its sum."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, whole in _whole(batches, scale, offset):
            size = whole.shape[1]
            own = np.append(whole.sum(axis=0), len(whole)).astype(object)
            sums[size] = sums.get(size, 0) + own
        for size, own in sums.items():
            yield _rows(size, [np.arange(size + 1)], own)

    out = {}
    for size, sums in _gathered(plain.mapInArrow(add, "size int, i int, total decimal(38,0)"), ["i"]).items():
        n = sums.pop((size,))
        means = [divmod(sums[i,], n) for i in range(size)]
        out[size] = (n, np.array([m for m, _ in means], np.int64), np.array([r for _, r in means], np.int64))
    return out


def _squares(plain: DataFrame, scale: int, offset: int, centres: dict[int, np.ndarray]) -> dict[int, dict[tuple[int, ...], int]]:
    """For each length and each pair of dimensions ``i <= j``: the sum of squares of their centred sum."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[np.ndarray]] = {}
        for _, whole in _whole(batches, scale, offset):
            size = whole.shape[1]
            centred = np.ascontiguousarray((whole - centres[size]).T)
            if BLOCK * (2 * int(np.abs(centred).max())) ** 2 >= EXACT:
                centred = centred.astype(object)
            own = totals.setdefault(size, [np.zeros(size - i, object) for i in range(size)])
            for i in range(size):
                sums = centred[i:] + centred[i]
                own[i] += (sums * sums).sum(axis=1) if sums.dtype == object else np.einsum("ij,ij->i", sums, sums)
        for size, own in totals.items():
            for i, row in enumerate(own):
                yield _rows(size, [np.full(size - i, i), np.arange(i, size)], row)

    return _gathered(plain.mapInArrow(add, "size int, i int, j int, total decimal(38,0)"), ["i", "j"])


def covariance(squares: dict[tuple[int, ...], int], n: int, rest: np.ndarray) -> np.ndarray:
    """Covariances (divisor ``n``) from the sums of squares of centred sums, by differences of variances."""
    size = len(rest)
    variances = np.zeros((size, size), object)  # of each sum of two dimensions, times the square of n
    for (i, j), total in squares.items():
        variances[i, j] = variances[j, i] = n * total - (int(rest[i]) + int(rest[j])) ** 2
    single = variances.diagonal() // 4  # a dimension added to itself has four times its variance
    return ((variances - single[:, None] - single) // 2 / n ** 2).astype(np.float64)


def _identity_error(plain: DataFrame, scale: int, offset: int, model: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors, gathered anew from all of them, lies from the identity."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, whole in _whole(batches, scale, offset):
            white = model[whole.shape[1]].project(whole)
            sums[whole.shape[1]] = sums.get(whole.shape[1], 0) + white.T @ white
        for size, own in sums.items():
            i, j = np.indices(own.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(own.size, size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                 pa.array(own.ravel())], ["size", "i", "j", "total"])

    parts = plain.mapInArrow(add, "size int, i int, j int, total double").where("not isnan(total)")
    errors: dict[int, float] = {}
    for row in parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).toLocalIterator():
        error = abs(row["total"] / model[row["size"]].n - (row["i"] == row["j"]))
        errors[row["size"]] = max(errors.get(row["size"], 0.0), error)
    return errors


def fit(plain: DataFrame, components: int, scale: int, offset: int) -> dict[int, Whitening]:
    """The whitening of the vectors (second column) of every length that occurs."""
    centres = _centres(plain, scale, offset)
    squares = _squares(plain, scale, offset, {size: centre for size, (_, centre, _) in centres.items()}) if centres else {}
    model = {}
    for size, (n, centre, rest) in centres.items():
        matrix = covariance(squares[size], n, rest)
        values, vectors = np.linalg.eigh(matrix)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        least = values.max(initial=0) * size * np.finfo(float).eps
        model[size] = Whitening(n, centre, rest, matrix, np.where(values > least, values, 0.0), vectors)
    for size, error in (_identity_error(plain, scale, offset, model) if model else {}).items():
        model[size].identity_error = error
    return model


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000,
           vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every vector along the leading principal components, scaled to unit variance.

    Entries first become the whole numbers ``floor(scale * c) + offset``. One
    row for each vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted), ``deviation`` (squared distance
    from the mean, times ``n`` squared, exact), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (the largest
    entry by which the covariance of all whitened vectors misses the identity).

    Vectors that are null, empty or hold null or non-finite entries are left
    out. A null id is kept and repeated rows count each. Vectors of different
    lengths are whitened apart. A component without variance, as with equal or
    very few vectors, has a null ``whitened``. Other columns are left out.
    """
    plain = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    model = fit(plain, components, scale, offset)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole in _whole(batches, scale, offset):
            own = model[whole.shape[1]]
            white = own.project(whole)
            rows, kept = white.shape
            row = pa.array(np.repeat(np.arange(rows), kept))
            yield pa.RecordBatch.from_arrays([
                ids.take(row), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kept, own.n)),
                pa.array([Decimal(d) for d in own.deviations(whole)], WHOLE).take(row),
                pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(own.explained, rows)),
                pa.array(np.full(rows * kept, own.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = plain.schema["vec_id"].dataType.simpleString()
    return plain.mapInArrow(apply, f"vec_id {kind}, component int, n long, deviation decimal(38,0), "
                                   "whitened double, explained double, identity_error double")
