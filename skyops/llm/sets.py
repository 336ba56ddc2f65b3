"""Full sets of the few documents that are compared, and the comparison itself."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that picks documents out of the texts: 4 MB.
SLOTS = 1 << 25


def binaries(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    size = rows.dtype.itemsize * rows.shape[1]
    fixed = pa.Array.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
    return fixed.cast(pa.binary())


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The values of ``hashes``, sorted, each once."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def slot(id_: str) -> Column:
    """The bit that stands for an id in :func:`chooser`."""
    return F.pmod(F.xxhash64(id_), F.lit(SLOTS))


def _filled_slots(members: DataFrame) -> Callable[[pa.Array], pa.Array]:
    """Which slots belong to an id in ``members``: a bit for each, of fixed total size, sent to every executor."""
    slots = members.select((slot("id") + 1).alias("slot"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        bits[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = members.sparkSession.sparkContext.broadcast(bits)

    def filled(own: pa.Array) -> pa.Array:
        own = own.to_numpy()
        return pa.array((shared.value[own >> 3] >> (own & 7).astype(np.uint8) & 1).astype(bool))

    return filled


def chooser(members: DataFrame) -> Callable[[pa.RecordBatch, int], pa.RecordBatch]:
    """A filter for batches that keeps the rows of all ids in ``members``, given the column that holds their slots.

    A bit for each hashed id says which texts to read, so no text is shuffled;
    the few others that share a bit do no harm.
    """
    filled = _filled_slots(members)
    return lambda batch, column: batch.filter(filled(batch.column(column)))


def may_be_among(members: DataFrame, id_: str) -> Column:
    """False for rows whose id is surely not in ``members`` (``id``), true for all that are and a few others."""
    filled = _filled_slots(members)

    def test(own: pa.Array) -> pa.Array:
        return filled(own)

    return F.arrow_udf(test, "boolean")(slot(id_))


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The consecutive rows that agree in the first ``keys`` columns, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held:
            batch = pa.concat_batches([*held, batch])
        values = [batch.column(k).to_numpy() for k in range(keys)]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        bounds = [0, *cuts.tolist()]
        for a, b in zip(bounds, bounds[1:]):
            yield batch.slice(a, b - a)
        held = [batch.slice(bounds[-1])]
    yield from held


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets (``id``, ``set``) share at least ``percent`` per cent of their union."""
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                    both = int((x[at] == y).sum())
                    keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))

    left, right = (sets.select(F.col("id").alias(k), F.col("set").alias(f"set_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")
