"""Exact top-k search by inner product with vector-approximation files.

Vectors are whole numbers. Every component is also kept as one of 256 cells of
its range, an eighth of its size. A query first scans the cells, which bound
each score from both sides, and then reads exact vectors in the order of
their bounds until no unread one can reach the k-th best score.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyops.llm.store import file_system, write_file
from skyops.llm.units import ragged
from skyops.session import run_dir

CELLS = 256
#: Queries of one file, and scores held at once.
QUERIES = 4096
SCORES = 1 << 22
#: Vectors that a task holds with their cells at once.
BLOCK = 1 << 16


def _whole(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and ``floor(scale * x)`` of usable vectors, one array for each length that occurs."""
    for batch in batches:
        lists = batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.values.slice(lists.offsets[0].as_py(), int(sizes.sum()))
        flat = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null component turns into NaN
        firsts = np.cumsum(sizes) - sizes
        usable = lists.is_valid().to_numpy(zero_copy_only=False) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
        usable &= bad[firsts + sizes] == bad[firsts]
        for size in np.unique(sizes[usable]):
            rows = np.flatnonzero(usable & (sizes == size))
            values = np.floor(flat[firsts[rows][:, None] + np.arange(size)] * scale)
            largest = np.abs(values).max(initial=0)
            yield (batch.column(0).take(pa.array(rows)).to_numpy(),
                   values.astype(np.int64) if largest < 2.0 ** 62 else np.vectorize(int, otypes=[object])(values))


class Approximation:
    """Exact vectors of one length with their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        exact = vectors.astype(np.float64)
        self.low = exact.min(axis=0, initial=np.inf)
        self.width = np.maximum((exact.max(axis=0, initial=-np.inf) - self.low) / (CELLS - 1), 1e-9)
        self.cells = np.rint((exact - self.low) / self.width).astype(np.uint8)
        self.largest = np.abs(exact).max(initial=0)
        self.places = self.cells.T.astype(np.float64)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, vector id and score of each query's k best vectors, its own id left out."""
        real = queries.astype(np.float64)
        # Scores from cell centres, and how far the true ones may lie from them, rounding included.
        centres = (real * self.width) @ self.places + (real @ self.low)[:, None]
        slack = np.abs(real) @ self.width * 0.5 + np.abs(real).sum(axis=1) * (self.largest + 1) * 1e-12 + 1
        own = np.flatnonzero(np.isin(ids, self.ids))
        for q in own:
            centres[q, self.ids == ids[q]] = -np.inf
        n = min(k, len(self.ids))
        least = np.partition(centres, len(self.ids) - n, axis=1)[:, len(self.ids) - n] - 2 * slack
        q, v = np.nonzero((centres >= least[:, None]) & (centres > -np.inf))
        order = np.lexsort((-centres[q, v], q))
        q, v = q[order], v[order]
        wide = self.largest * np.abs(real).max(initial=0) * max(1, queries.shape[1]) >= 2.0 ** 62
        left, right = (x.astype(object) if wide else x for x in (queries, self.vectors))
        counts = np.bincount(q, minlength=len(ids))
        firsts, done = np.cumsum(counts) - counts, np.zeros(len(ids), np.int64)
        best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        open_ = np.flatnonzero(counts)
        kth = np.full(len(ids), -np.inf)
        tops = np.full((len(ids), k), -np.inf)
        while len(open_):  # read the next k vectors of every query that is not certain yet
            take = np.minimum(k, counts[open_] - done[open_])
            at = ragged(firsts[open_] + done[open_], take)
            score = (left[q[at]] * right[v[at]]).sum(axis=1)
            best.append((q[at], v[at], score))
            done[open_] += take
            padded = np.full((len(open_), k), -np.inf)
            padded[np.repeat(np.arange(len(open_)), take), ragged(np.zeros_like(take), take)] = score.astype(np.float64)
            tops[open_] = -np.sort(-np.concatenate([tops[open_], padded], axis=1), axis=1)[:, :k]
            kth[open_] = tops[open_, -1]
            more = open_[done[open_] < counts[open_]]
            following = firsts[more] + done[more]
            open_ = more[centres[q[following], v[following]] + slack[more] >= kth[more]]
        q, v, score = (np.concatenate(c) for c in zip(*best)) if best else (np.empty(0, np.int64),) * 3
        order = np.lexsort((self.ids[v], -score, q)) if score.dtype != object else np.array(
            sorted(range(len(q)), key=lambda i: (q[i], -score[i], self.ids[v[i]])), np.int64)
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < k
        score = np.clip(score[keep], -(2 ** 63), 2 ** 63 - 1).astype(np.int64)
        return ids[q[keep]], self.ids[v[keep]], score


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``is_query`` selects.

    Components are first turned into ``floor(scale * x)``. Columns: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer than ``k`` other vectors gets them all. Vectors that are
    null, hold null or non-finite components or have no id take no part, and
    vectors meet only vectors of their own length. Rows that share an id are
    never each other's result; of such queries one usable vector counts. Scores beyond the
    range of a long are cut to it.
    """
    plain = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    folder = run_dir(vectors.sparkSession, "queries")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, files = TaskContext.get().partitionId(), []
        for ids, values in _whole(batches, scale):
            for first in range(0, len(ids), QUERIES):
                files.append(f"{folder}/{part:06d}-{len(files):06d}.npz")
                own = {"ids": ids[first:first + QUERIES], "values": values[first:first + QUERIES]}
                write_file(files[-1], lambda out: np.savez(out, **own))
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["file"])

    queries = vectors.where(is_query).select(F.col(vec_id).cast("long").alias("vec_id"),
                                             F.col(embedding).cast("array<double>").alias("embedding"))
    usable = queries.where(F.forall("embedding", lambda x: F.abs(x) < float("inf")))  # NaN counts as larger
    files = sorted(r.file for r in usable.dropDuplicates(["vec_id"]).mapInArrow(write, "file string").collect())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for ids, values in _whole(batches, scale):
            own = waiting.setdefault(values.shape[1], [])
            own.append((ids, values))
            if sum(len(i) for i, _ in own) >= BLOCK:
                yield from answer(waiting.pop(values.shape[1]))
        for own in waiting.values():
            yield from answer(own)

    def answer(vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """The best vectors of one block for every query of their length."""
        part = Approximation(*(np.concatenate(c) for c in zip(*vectors)))
        step = max(1, SCORES // len(part.ids))
        for file in files:
            system, path = file_system(file)
            with system.open_input_file(path) as source, np.load(io.BytesIO(source.read()), allow_pickle=True) as own:
                ids, values = own["ids"], own["values"]
            if values.shape[1] != part.vectors.shape[1]:
                continue
            for first in range(0, len(ids), step):
                found = part.search(ids[first:first + step], values[first:first + step], k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (plain.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
